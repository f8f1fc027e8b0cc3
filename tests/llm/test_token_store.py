"""Test token store round trips through sequential reads and key lookups."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest

from tallyhouse.llm.blocks import mix64
from tallyhouse.llm.perfect_hash import bucket_index, find_pilots, slot_index
from tallyhouse.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    stored_token_checksums,
)
from tallyhouse.llm.token_store import TokenStore, write_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.llm.test_bpe import reference_token_ids
from tests.support import create_df, collect_rows, values


@pytest.mark.parametrize("count", [1, 2, 3, 17, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = mix64(np.arange(count, dtype=np.uint64))
    pilots = find_pilots(keys)
    assert sorted(slot_index(keys, pilots[bucket_index(keys, count)], count)) == list(
        range(count)
    )
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.append(keys, keys[0]))


@pytest.mark.usefixtures("like_a_cluster")
def test_shards_store_raw_token_ids_in_doc_id_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(200))]
    rows = [((i * 7919) % 1009 - 500, text) for i, text in enumerate(texts)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    root = tmp_path / "a store 100%"
    actual = collect_rows(stored_token_checksums(spark, str(tmp_path), str(root)))

    tokens_by_doc = {
        doc_id: [*reference_token_ids(BYTE_TOKENIZER, text), 0]
        for doc_id, text in sorted(rows)
    }
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    assert sorted(actual) == [
        (
            doc_id,
            offset,
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4").tobytes()),
        )
        for (doc_id, token_ids), offset in zip(tokens_by_doc.items(), offsets)
    ]
    # The store must ignore orphaned files left by failed tasks.
    (root / "shards" / "000000-stray.bin").write_bytes(b"xx")
    store = TokenStore(str(root))
    assert len(store.shards) == 3
    shards = [np.fromfile(root / shard.file, "<u2") for shard in store.shards.values()]
    assert np.concatenate(shards).tolist() == [
        token_id for token_ids in tokens_by_doc.values() for token_id in token_ids
    ]
    for doc_id in range(-510, 510):
        fetched = store.get(doc_id)
        assert (None if fetched is None else fetched.tolist()) == tokens_by_doc.get(
            doc_id
        )

    lookup_ids = [*range(-510, 510, 3), 3, None]
    fetched = store.read(store.locate(create_df(spark, "doc_id long", zip(lookup_ids))))
    assert sorted(collect_rows(fetched.select("doc_id", "token_ids"))) == [
        (doc_id, token_ids)
        for doc_id, token_ids in tokens_by_doc.items()
        if doc_id in lookup_ids
    ]


def test_stores_edge_case_rows_and_32_bit_token_ids(spark, tmp_path):
    rows, eos_token_id = edge_case_rows(), 70_000
    docs = with_conflicting_columns(documents(spark, rows))
    store = write_tokens(docs, str(tmp_path), WORD_TOKENIZER, eos_token_id)
    stored_df = store.read(store.documents(spark)).orderBy("start")
    expected = [
        (row[0], [*reference_token_ids(WORD_TOKENIZER, row[1]), eos_token_id])
        for row in rows
    ]
    actual = collect_rows(stored_df.select("doc_id", "token_ids"))
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert values(stored_df, "doc_id")[-3:] == [2**63 - 1, None, None]
    assert store.get(100).tolist() == stored_df.filter("doc_id = 100").first().token_ids
    assert store.get(0).tolist() == [eos_token_id]


@pytest.mark.usefixtures("like_a_cluster")
def test_computes_checksum_per_row_for_null_and_duplicate_doc_ids(spark, tmp_path):
    rows = [
        (1, "one"),
        (1, "one"),
        (1, "another one"),
        (2, None),
        (None, "no id"),
        (None, "no id"),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_rows(stored_token_checksums(spark, str(tmp_path)).orderBy("start"))
    encoded_rows = [
        (doc_id, [*reference_token_ids(BYTE_TOKENIZER, text), 0])
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, size, checksum) for doc_id, _, size, checksum in actual
    ) == Counter(
        (doc_id, len(token_ids), zlib.crc32(np.array(token_ids, "<u4").tobytes()))
        for doc_id, token_ids in encoded_rows
    )
    _, offsets, sizes, _ = zip(*actual)
    assert offsets == tuple(accumulate(sizes[:-1], initial=0))


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    store = write_tokens(documents(spark, []), str(tmp_path), BYTE_TOKENIZER, 0)
    assert store.get(0) is None
    assert store.read(
        store.locate(create_df(spark, "doc_id long", [(0,), (1,)]))
    ).isEmpty()
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, [(1, "a")]), str(tmp_path), BYTE_TOKENIZER, 0)
    assert Path(tmp_path, "manifest.json").exists()
