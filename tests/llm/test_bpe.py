"""Test that token IDs and decoded text match the tokenizers library."""

import hashlib
import json
import random
from functools import cache
from string import ascii_lowercase
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import bpe
from tallyhouse.llm.chunks import read_tokenizer
from tallyhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_digests
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from tests.support import create_df, collect_rows, values

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'.!<|>×÷ÉßÿΣİ̸́字😀07",
    *("  ", "'s", "'LL", "the", "Word", "aaaaa"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=14
).map("".join)


@cache
def loaded(name):
    definition = read_tokenizer(name)
    return bpe.Vocabulary(definition), Tokenizer.from_str(definition)


def reference_token_ids(name, text):
    return loaded(name)[1].encode(text or "", add_special_tokens=False).ids


@parametrize_tokenizers
@settings(max_examples=200, deadline=None, database=None)
@given(blocks=st.lists(st.lists(TEXTS, max_size=6), max_size=3))
def test_encode_and_decode_match_reference_tokenizer(name, blocks):
    vocabulary, reference = loaded(name)
    encoder = vocabulary.encoder()
    for texts in blocks:
        expected = [reference_token_ids(name, text) for text in texts]
        ids = encoder(pa.array(texts, pa.string()))
        assert ids.to_pylist() == expected
        assert vocabulary.decode(ids).to_pylist() == [
            reference.decode(x, False) for x in expected
        ]


@parametrize_tokenizers
def test_encodes_long_repetitive_words(name):
    texts = [
        "a" * 100_001,
        "ab" * 30_000,
        "=" * 50_000,
        " " * 20_000 + "x",
        "0" * 9_999,
    ]
    ids = loaded(name)[0].encoder()(pa.array(texts))
    assert ids.to_pylist() == [reference_token_ids(name, text) for text in texts]


@parametrize_tokenizers
@pytest.mark.parametrize(
    "letters", [ascii_lowercase, "的一是不了人我在有他这中大来上のにはをたがでてとし"]
)
def test_long_random_word_merges_in_bounded_rounds(name, letters):
    text = "".join(random.Random(1).choices(letters, k=100_000))
    with patch.object(bpe, "find_sorted", wraps=bpe.find_sorted) as find_sorted_spy:
        ids = loaded(name)[0].encoder()(pa.array([text]))
    assert ids.to_pylist() == [reference_token_ids(name, text)]
    assert find_sorted_spy.call_count < 600


@pytest.mark.parametrize("seed", range(60))
def test_batched_merges_match_sequential_merges(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    ranks = {}
    max_token_length = rng.randint(2, 6)
    for _ in range(40):
        left, right = rng.choices(tokens, k=2)
        if len(left + right) <= max_token_length and left + right not in tokens:
            ranks[left, right] = len(ranks)
            tokens.append(left + right)

    def merge_sequentially(word):
        parts = list(word)
        while candidates := [
            (ranks[x], i) for i, x in enumerate(zip(parts, parts[1:])) if x in ranks
        ]:
            _, i = min(candidates)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return list(map(tokens.index, parts))

    words = [
        "".join(rng.choice(tokens) * rng.choice([1, 1, 2, 25]) for _ in range(length))
        for length in range(1, 14)
    ]
    merges = [
        list(map(tokens.index, (left, right, left + right))) for left, right in ranks
    ]
    symbols = np.array(list(map(tokens.index, "".join(words))), np.int32)
    table = bpe.MergeTable(np.array(merges), max_token_length)
    ids, offsets = table.merge(symbols, np.cumsum([0, *map(len, words)]))
    assert list(map(list, np.split(ids, offsets[1:-1]))) == list(
        map(merge_sequentially, words)
    )


def test_rejects_merges_ranked_before_their_inputs():
    with pytest.raises(ValueError, match="rank after"):
        bpe.MergeTable(np.array([[2, 0, 3], [0, 1, 2]]), reach=3)


def test_byte_level_round_trip_is_lossless(spark):
    rows = edge_case_rows()
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, rows)), BYTE_TOKENIZER
    )
    assert collect_rows(bpe.decode(encoded_df, BYTE_TOKENIZER)) == [
        (row[0], row[1] or "") for row in rows
    ]
    assert bpe.round_trip(documents(spark, []), BYTE_TOKENIZER).isEmpty()


def test_decode_skips_null_and_unknown_ids_and_replaces_invalid_utf8(spark):
    id_lists = [
        None,
        [],
        [0, None, -1, 10**6, 1],
        reference_token_ids(BYTE_TOKENIZER, "😀")[:1],
    ]
    encoded_df = create_df(
        spark, "doc_id long, token_ids array<int>", enumerate(id_lists)
    )
    assert values(bpe.decode(encoded_df, BYTE_TOKENIZER), "text") == ["", "", '!"', "�"]


def test_digests_match_reference_tokenizer(spark, tmp_path):
    def expected_row(doc_id, text, *_):
        ids = reference_token_ids(WORD_TOKENIZER, text)
        hash_inputs = (
            " ".join(map(str, ids)),
            loaded(WORD_TOKENIZER)[1].decode(ids, False),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    documents(spark, edge_case_rows()).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_rows(bpe_digests(spark, str(tmp_path)))
    assert sorted(actual, key=str) == sorted(
        (expected_row(*row) for row in edge_case_rows()), key=str
    )


def test_rejects_context_dependent_pre_tokenizer(tmp_path):
    spec = json.loads(read_tokenizer(BYTE_TOKENIZER))
    spec["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level BPE"):
        read_tokenizer(str(tmp_path / "other.json"))
