"""Test that each text's result is independent of the rest of its block. All texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import licenses, secret_scan, toxicity
from tallyhouse.llm.blocks import split_batch
from tallyhouse.llm.quality_model import text_features
from tallyhouse.llm.words import Words, hash_shingles

TEXT_FRAGMENTS = [
    *" \n\r.\x00\xa0İ😀a",
    *("one two three ", "Word", "tok", "en = ", "token = ", "0123456789abcdef"),
    *("Released under", " the MIT License", "All rights reserved"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=7).map("".join),
    min_size=1,
    max_size=6,
)

MATCHER = licenses._TemplateMatcher(licenses.TEMPLATES, licenses.MIN_COSINE)
SCANNER = secret_scan._make_scanner(secret_scan.RULES)


def licence_matches(texts):
    return MATCHER.match(texts)[0].to_pylist()


def quality_features(texts):
    return np.column_stack(text_features(texts)).tolist()


def character_ngrams(texts):
    row_indices, features = toxicity._deduplicate_entries(
        toxicity._iter_hashed_ngrams(texts)
    )
    return [features[row_indices == i].tolist() for i in range(len(texts))]


def word_shingles(texts):
    words = Words.of(texts)
    hashes, row_indices = hash_shingles(words.hashes(), words.rows, 5)
    return [hashes[row_indices == i].tolist() for i in range(len(texts))]


@pytest.mark.parametrize(
    "compute",
    [licence_matches, quality_features, character_ngrams, word_shingles, SCANNER],
)
@settings(max_examples=200, deadline=None, database=None)
@given(texts=TEXTS)
def test_sliced_block_results_match_per_text_results(compute, texts):
    block = pa.array(["token", *texts, "tail"]).slice(1, len(texts))
    assert compute(block) == [compute(pa.array([text]))[0] for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text(max_size=30)), st.integers(1, 40))
def test_split_batch_preserves_rows_and_exceeds_size_by_at_most_one_text(
    texts, block_size
):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    blocks = [
        block["text"].to_pylist() for block in split_batch(batch, "text", block_size)
    ]
    assert [text for block in blocks for text in block] == texts
    assert all(
        len("".join(filter(None, block[:-1])).encode()) < block_size for block in blocks
    )
