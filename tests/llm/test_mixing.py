"""Test that source mixtures meet their entropy targets and stay within their token budgets."""

from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.mixing import (
    MixtureConfig,
    choose_exponent,
    mix_sources,
    build_mixture_schedule,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_multiset

SIZES = np.array([9000.0, 900.0, 100.0])
ONE_EACH = np.ones(3)


def expected_weights(config, budget=10_000):
    raw_weights = SIZES ** choose_exponent(SIZES, ONE_EACH, budget, config)
    return raw_weights / raw_weights.sum()


def test_bisection_reaches_target_entropy_subject_to_max_epochs():
    weights = expected_weights(MixtureConfig(target_entropy=0.8, max_epochs=100))
    assert -weights @ np.log(weights) / np.log(3) == pytest.approx(0.8)
    assert expected_weights(MixtureConfig(target_entropy=0.8, max_epochs=3))[
        -1
    ] == pytest.approx(0.03)
    assert expected_weights(MixtureConfig(target_entropy=0.1)) == pytest.approx(
        SIZES / 10_000
    )
    assert expected_weights(
        MixtureConfig(target_entropy=1), budget=30
    ) == pytest.approx(ONE_EACH / 3)
    with pytest.raises(ValueError, match="epochs"):
        expected_weights(MixtureConfig(max_epochs=2), budget=20_001)


@pytest.mark.usefixtures("like_a_cluster")
def test_schedule_fills_source_quotas_with_permuted_blocks(spark):
    sources = ["hot"] * 800 + ["mid"] * 150 + [None] * 50
    rows = [(i, prose(i, 5 + i % 30), "en", source) for i, source in enumerate(sources)]
    docs = documents(spark, rows)
    config = MixtureConfig(target_entropy=0.9, max_epochs=4)
    schedule_df = build_mixture_schedule(docs, config)
    entries = schedule_df.collect()
    budget = sum(len(split_words(row[1])) for row in rows)
    weights = {entry.source: entry.weight for entry in entries}
    assert -sum(w * np.log(w) for w in weights.values()) / np.log(3) == pytest.approx(
        0.9
    )
    for source, weight in weights.items():
        source_entries = [entry for entry in entries if entry.source == source]
        assert (
            0
            <= round(weight * budget) - sum(entry.n_tokens for entry in source_entries)
            < 35
        )
        counts_by_doc = Counter(entry.doc_id for entry in source_entries)
        counts = {counts_by_doc[row[0]] for row in rows if row[3] == source}
        assert max(counts) - min(counts) == 1 and max(counts) <= 4

    def get_block_order(epoch):
        epoch_entries = (
            entry for entry in entries if (entry.source, entry.epoch) == (None, epoch)
        )
        return [
            block
            for _, block in sorted(
                {(entry.block_rank, entry.block) for entry in epoch_entries}
            )
        ]

    assert sorted(get_block_order(0)) == sorted(get_block_order(1)) and get_block_order(
        0
    ) != get_block_order(1)
    assert collect_multiset(
        build_mixture_schedule(docs.repartition(5), config)
    ) == collect_multiset(schedule_df)


def test_accepts_custom_token_column_and_varies_sample_by_seed(spark):
    docs = documents(spark, [(i, "x" * 10, "en", "ab"[i % 4 == 0]) for i in range(200)])
    samples = [
        collect_multiset(
            mix_sources(
                docs, MixtureConfig(1.0, budget=600, token_column="n_chars", seed=seed)
            )
        )
        for seed in (0, 1)
    ]
    assert samples[0] != samples[1]
    assert all(
        Counter(row[3] for row in sample.elements()) == {"a": 30, "b": 30}
        for sample in samples
    )


def test_zero_target_entropy_only_drops_sources_without_tokens(spark):
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), (500, "", "en", "silent")])
    )
    mixed_df = mix_sources(docs, MixtureConfig(target_entropy=0))
    assert mixed_df.columns == docs.columns
    assert collect_multiset(mixed_df) == collect_multiset(
        docs.filter("NOT source <=> 'silent'")
    )
    assert build_mixture_schedule(documents(spark, [])).isEmpty()
