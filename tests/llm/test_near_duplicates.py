"""Test the token-group similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import numpy as np
import pytest

from tallyhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tallyhouse.llm.queries import duplicate_classes, read_documents
from tallyhouse.llm.shingle_sets import SimilarityConfig
from tallyhouse.llm.token_groups import TokenGroup
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_multiset, collect_rows


def brute_force_clusters(rows, similarity=SimilarityConfig()):
    def build_shingles(text):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - similarity.width + 1, bool(words)))
        return {tuple(words[start : start + similarity.width]) for start in starts}

    shingle_sets = [build_shingles(row[1]) for row in rows]
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if (
            intersection_size
            and 100 * intersection_size >= similarity.percent * union_size
        ):
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    return Counter(
        (
            row[0],
            len(shingles),
            min({rows[i][0] for i in members} - {None}, default=None),
        )
        for row, shingles, members in zip(rows, shingle_sets, clusters)
    )


def mutate_words(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = rng.choice([[], ["x"], [f"y{rng.random()}"]])
    return words


def test_clusters_edge_case_rows_and_pairs_at_exact_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    other_words = [f"v{i}" for i in range(104)]
    texts = [
        *(
            " ".join(part)
            for part in (words, words[:84], other_words, other_words[:83])
        ),
        *("TWO\twords", "two words", "ÉTÉ", "éTé", "étÉ", "ÉtÉ", "", " "),
        LONG_TEXT + " and a new ending",
        prose(2) + " more",
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 200)]
    actual = collect_multiset(
        cluster_near_duplicates(with_conflicting_columns(documents(spark, rows)))
    )
    assert actual == brute_force_clusters(rows)
    assert actual.keys() >= {(201, 80, 200), (203, 79, 203), (205, 1, 5), (210, 0, 210)}


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=1, percent=55)]
)
def test_handles_transitive_matches_skew_and_boilerplate_across_small_slices(
    spark, similarity
):
    rng = random.Random(similarity.percent)
    base, boilerplate, revision = (
        split_words(prose(seed, 120)) for seed in (10, 11, 12)
    )
    texts = [base] * 60 + [
        mutate_words(rng, base, rng.randint(1, 5)) for _ in range(120)
    ]
    texts += [
        boilerplate + split_words(prose(seed, rng.randint(8, 90)))
        for seed in range(100, 160)
    ]
    texts += [revision := mutate_words(rng, revision, 2) for _ in range(40)]
    texts += [rng.choices(ascii_lowercase, k=rng.randint(1, 12)) for _ in range(90)]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), similarity, 20_000, slice_texts=12
    )
    assert collect_multiset(clusters_df) == brute_force_clusters(rows, similarity)


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    rows = collect_rows(read_documents(spark, sample_dir))
    assert collect_multiset(
        duplicate_classes(spark, sample_dir)
    ) == brute_force_clusters(rows)


def test_union_filter_prunes_only_queries_that_cannot_match():
    def make_group(*token_sets):
        sizes = np.array(list(map(len, token_sets)))
        return TokenGroup.of(
            np.arange(len(token_sets)), sizes, sizes, np.concatenate(token_sets)
        )

    indexed = make_group(range(0, 10), range(5, 15))
    queries = make_group(
        range(0, 8), range(3, 13), range(8, 18), range(0, 7), range(50, 60)
    )
    assert queries.may_link(indexed, SimilarityConfig()).tolist() == [
        True,
        True,
        False,
        False,
        False,
    ]
    assert np.argwhere(queries.links(indexed, SimilarityConfig())).tolist() == [[0, 0]]


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    duplicates = [
        (None, prose(20)),
        (301, prose(20)),
        (300, prose(20) + " more"),
        (302, ""),
        (303, ""),
    ]
    docs = with_conflicting_columns(documents(spark, [*edge_case_rows(), *duplicates]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    dropped = collect_multiset(docs) - collect_multiset(deduplicated_df)
    assert Counter(row[:2] for row in dropped.elements()) == Counter(
        [*duplicates[:2], (100, prose(3))]
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
