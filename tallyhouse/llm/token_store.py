"""Store token ids in raw binary shards, with constant-time document lookup by key.

A store is a directory with the following layout (binary files are little-endian):

- ``shards/*.bin``: raw 16-bit or 32-bit token ids, in ascending ``doc_id`` order.
- ``index/*.mph``: one minimal perfect hash per partition of the key space. N 32-bit pilots are
  followed by N slots, each with a key's fingerprint and the shard, offset and length of its tokens.
- ``documents/``: the same document locations as a Parquet table, for listing.
- ``manifest.json``: the shards and index partitions in order. Written last to commit the store.

Each task attempt writes uniquely named files, and the manifest lists only those of successful
tasks. A lost executor can therefore leave an orphaned file, but cannot corrupt the store. The
directory must be on a file system accessible to both Spark and pyarrow.
"""

import json
from array import array
from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tallyhouse.llm.blocks import (
    to_list_array,
    flatten_list_array,
    sizes_to_offsets,
    find_run_starts,
    mix64,
    split_batch,
    text_or_empty,
)
from tallyhouse.llm.chunks import (
    ALPHABET,
    ENCODER_BLOCK_SIZE,
    PLAIN_WORD_PATTERN,
    ChunkEncoder,
    read_tokenizer,
)
from tallyhouse.llm.perfect_hash import bucket_index, find_pilots, slot_index
from tallyhouse.session import shuffle_partitions
from tallyhouse.storage.files import Folder

_MANIFEST_FILE = "manifest.json"
_PILOT_DTYPE = np.dtype("<i4")
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "doc_id long, shard int, offset long, n_tokens int"
_KEYS_PER_PART = 2**20
_TOKENS_PER_BATCH = 2**21


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int
) -> "TokenStore":
    """Tokenize each ``text`` in full, append ``end_id``, and write a store to an empty directory.

    Writes one shard per non-empty shuffle partition. A null or empty text is stored as just
    ``end_id``. Every row is stored: rows with a null ``doc_id`` sort last and are not indexed, and a
    duplicate ``doc_id`` resolves to its first row. Other columns are ignored, and empty input
    produces an empty store.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    definition = read_tokenizer(tokenizer)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = "<u2" if max_token_id < 2**16 else "<u4"

    # The last two sort keys break ties within a doc_id and spread skewed ids across partitions.
    sort_keys = (asc_nulls_last("doc_id"), "tie", "origin")
    texts_df = docs.select(
        col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        xxhash64("text").alias("tie"),
        spark_partition_id().alias("origin"),
    )
    partitioned_df = texts_df.repartitionByRange(shuffle_partitions(spark), *sort_keys)
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    write_shard = partial(_write_shard, folder.path, definition, id_type, end_id)
    written_df = sorted_df.mapInArrow(write_shard, f"{_LOCATION_SCHEMA}, file string")
    written_df.write.parquet(f"{folder.path}/documents")

    locations_df = spark.read.schema(written_df.schema).parquet(
        f"{folder.path}/documents"
    )
    shard_sizes_df = locations_df.groupBy("shard", "file").agg(
        F.sum("n_tokens"), F.count("*")
    )
    shards = sorted(shard_sizes_df.collect())
    starts = accumulate((n_tokens for _, _, n_tokens, _ in shards), initial=0)
    n_parts = max(
        len(shards), 1 + sum(n_rows for *_, n_rows in shards) // _KEYS_PER_PART
    )

    def write_part(entries: pa.Table) -> pa.Table:
        return _write_index_part(root, entries)

    root = folder.path
    entries_df = _with_part(locations_df.drop("file"), n_parts)
    index_files = dict(
        entries_df.groupBy("part")
        .applyInArrow(write_part, "part long, file string")
        .collect()
    )
    manifest = {
        "id_type": id_type,
        "shards": {
            str(row.shard): asdict(Shard(row.file, start))
            for row, start in zip(shards, starts)
        },
        "index_parts": [index_files.get(part_id) for part_id in range(n_parts)],
    }
    folder.create_text(_MANIFEST_FILE, json.dumps(manifest))
    return TokenStore(folder.path)


@dataclass(frozen=True)
class Shard:
    """A file of token ids and its start offset in the global token stream."""

    file: str
    start: int


class TokenStore:
    """Token store reader. ``get`` needs no Spark session, so training jobs can call it directly."""

    def __init__(self, path: str):
        self.path = path
        with _open_input(f"{path}/{_MANIFEST_FILE}") as file:
            manifest = json.loads(file.read())
        self.id_type = np.dtype(manifest["id_type"])
        self.shards = {
            int(shard_id): Shard(**shard)
            for shard_id, shard in manifest["shards"].items()
        }
        self._parts: list[str | None] = manifest["index_parts"]

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent, in three small reads: pilot, slot, ids."""
        key = np.array([doc_id], "<i8")
        index_path = self._parts[
            (xxh64_intdigest(key.tobytes(), seed=42) >> 1) % len(self._parts)
        ]
        if index_path is None:
            return None
        fingerprint = _fingerprints(key)
        with _open_input(f"{self.path}/{index_path}") as index_file:
            n_keys = _key_count(index_file)
            pilot = _read(
                index_file, _PILOT_DTYPE, bucket_index(fingerprint, n_keys)[0], 1
            )
            (slot_id,) = slot_index(fingerprint, pilot, n_keys)
            (slot,) = _read(
                index_file, _SLOT_DTYPE, slot_id, 1, n_keys * _PILOT_DTYPE.itemsize
            )
        if slot["fingerprint"] != fingerprint[0]:
            return None
        with _open_input(
            f"{self.path}/{self.shards[slot['shard']].file}"
        ) as shard_file:
            return _read(shard_file, self.id_type, slot["offset"], slot["n_tokens"])

    def documents(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id``, ``shard``, ``offset`` and ``n_tokens`` of every stored row."""
        return spark.read.schema(_LOCATION_SCHEMA).parquet(f"{self.path}/documents")

    def locate(self, keys_df: DataFrame) -> DataFrame:
        """Look up each distinct ``doc_id`` in the index and return its ``documents`` row, if any."""

        def probe_index(lookup_keys: pa.Table) -> pa.Table:
            doc_ids = lookup_keys["doc_id"].to_numpy()
            index_path = self._parts[lookup_keys["part"][0].as_py()]
            fingerprints, slots = _fingerprints(doc_ids), np.zeros(
                len(doc_ids), _SLOT_DTYPE
            )
            if index_path is not None:
                with _open_input(f"{self.path}/{index_path}") as index_file:
                    n_keys = _key_count(index_file)
                    pilots = _read(index_file, _PILOT_DTYPE, 0, n_keys)
                    table = _read(index_file, _SLOT_DTYPE, 0, n_keys, pilots.nbytes)
                slots = table[
                    slot_index(
                        fingerprints, pilots[bucket_index(fingerprints, n_keys)], n_keys
                    )
                ]
            found = (slots["fingerprint"] == fingerprints) & (index_path is not None)
            return pa.table(
                {
                    "doc_id": doc_ids[found],
                    **{name: slots[name][found] for name in _LOCATION_COLUMNS},
                }
            )

        distinct_df = keys_df.select(col("doc_id").cast("long")).distinct()
        return (
            _with_part(distinct_df, len(self._parts))
            .groupBy("part")
            .applyInArrow(probe_index, _LOCATION_SCHEMA)
        )

    def read(self, locations_df: DataFrame, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids`` per location.

        If ``packed`` is set, ``token_ids`` is binary (little-endian int32) instead of an array.
        """

        def load_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sub_batch_ids = (
                    sizes_to_offsets(batch["n_tokens"].to_numpy())[:-1]
                    // _TOKENS_PER_BATCH
                )
                run_starts = find_run_starts(batch["shard"].to_numpy(), sub_batch_ids)
                for start, end in zip(run_starts, [*run_starts[1:], len(batch)]):
                    yield self._load(batch.slice(start, end - start), packed)

        token_ids_ddl = "binary" if packed else "array<int>"
        return (
            locations_df.select("doc_id", *_LOCATION_COLUMNS)
            .repartitionById(max(self.shards, default=0) + 1, "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                load_batches,
                f"doc_id long, start long, n_tokens long, token_ids {token_ids_ddl}",
            )
        )

    def _load(self, locations: pa.RecordBatch, packed: bool) -> pa.RecordBatch:
        """Load documents from one shard, coalescing contiguous ranges into a single read."""
        shard = self.shards[locations["shard"][0].as_py()]
        offsets = locations["offset"].to_numpy()
        output_offsets = sizes_to_offsets(locations["n_tokens"].to_numpy())
        run_starts = find_run_starts(offsets - output_offsets[:-1])
        runs = zip(
            offsets[run_starts],
            np.diff(output_offsets[run_starts], append=output_offsets[-1]),
        )
        with _open_input(f"{self.path}/{shard.file}") as file:
            token_ids = np.concatenate(
                [_read(file, self.id_type, *run) for run in runs]
            ).astype("<i4")
        if packed:
            tokens = pa.array(
                [
                    chunk.tobytes()
                    for chunk in np.split(token_ids, output_offsets[1:-1])
                ],
                pa.binary(),
            )
        else:
            tokens = to_list_array(token_ids, output_offsets)
        columns = [
            locations["doc_id"],
            shard.start + offsets,
            np.diff(output_offsets),
            tokens,
        ]
        return pa.record_batch(columns, ["doc_id", "start", "n_tokens", "token_ids"])


def _write_shard(
    root: str,
    definition: str,
    id_type: str,
    end_id: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = (
        sub_batch
        for batch in batches
        for sub_batch in split_batch(batch, "text", ENCODER_BLOCK_SIZE)
    )
    if (first_block := next(blocks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    encoder = _make_library_encoder(definition)
    shard_path = f"shards/{shard_id:06d}-{uuid4().hex}.bin"
    tokens_written = 0
    with _open_output(f"{root}/{shard_path}") as file:
        for block in chain([first_block], blocks):
            token_ids, offsets = flatten_list_array(encoder(block["text"]))
            file.write(
                np.insert(token_ids, offsets[1:], end_id).astype(id_type).tobytes()
            )
            offsets = tokens_written + offsets + np.arange(len(offsets))
            tokens_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "shard": np.full(len(block), shard_id, np.int32),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets).astype(np.int32),
                    "file": pa.repeat(shard_path, len(block)),
                }
            )


def _make_library_encoder(definition: str) -> ChunkEncoder:
    """Build an encoder that calls the ``tokenizers`` library once per distinct chunk."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    supports_fast_path = (
        tokenizer.normalizer is None and tokenizer.pre_tokenizer.pre_tokenize_str(" ")
    )

    def encode(chunks: pa.Array) -> pa.ListArray:
        # Plain words can skip normalization and pre-tokenization, which cost more than the merges.
        plain_mask = np.asarray(
            pc.match_substring_regex(chunks, PLAIN_WORD_PATTERN)
        ) & bool(supports_fast_path)
        token_ids, offsets = array("i"), array("i", [0])
        for chunk, is_plain in zip(
            np.asarray(chunks.cast(pa.large_binary())), plain_mask.tolist()
        ):
            if is_plain:
                for token in model.tokenize(
                    charmap_decode(chunk, "strict", ALPHABET)[0]
                ):
                    token_ids.append(token.id)
            else:
                token_ids.extend(
                    tokenizer.encode(chunk.decode(), add_special_tokens=False).ids
                )
            offsets.append(len(token_ids))
        return to_list_array(np.array(token_ids), np.array(offsets))

    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return ChunkEncoder(encode, special_tokens)


def _write_index_part(root: str, entries: pa.Table) -> pa.Table:
    entries = entries.sort_by([("shard", "ascending"), ("offset", "ascending")])
    doc_ids, first_indices = np.unique(entries["doc_id"].to_numpy(), return_index=True)
    fingerprints = _fingerprints(doc_ids)
    pilots = find_pilots(fingerprints)
    slot_ids = slot_index(
        fingerprints, pilots[bucket_index(fingerprints, len(doc_ids))], len(doc_ids)
    )
    table = np.zeros(len(doc_ids), _SLOT_DTYPE)
    table["fingerprint"][slot_ids] = fingerprints
    for name in _LOCATION_COLUMNS:
        table[name][slot_ids] = entries[name].to_numpy()[first_indices]
    part_id = entries["part"][0].as_py()
    name = f"index/{part_id:06d}-{uuid4().hex}.mph"
    with _open_output(f"{root}/{name}") as file:
        file.write(pilots.astype(_PILOT_DTYPE).tobytes() + table.tobytes())
    return pa.table({"part": [part_id], "file": [name]})


def _with_part(df: DataFrame, n_parts: int) -> DataFrame:
    part_id = shiftrightunsigned(xxhash64("doc_id"), 1) % n_parts
    return df.filter(isnotnull("doc_id")).withColumn("part", part_id)


def _fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    """Return collision-free key fingerprints, so lookups never produce false positives."""
    return mix64(doc_ids.astype(np.uint64))


def _key_count(index_file: pa.NativeFile) -> int:
    return index_file.size() // (_PILOT_DTYPE.itemsize + _SLOT_DTYPE.itemsize)


def _read(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, base_offset: int = 0
) -> np.ndarray:
    raw = file.read_at(
        int(count) * dtype.itemsize, base_offset + int(start) * dtype.itemsize
    )
    return np.frombuffer(raw, dtype, count)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Return a URI's file system and path. Hadoop URIs are unescaped, but pyarrow needs escaping."""
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe="/:@"))


def _open_input(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


def _open_output(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None)
