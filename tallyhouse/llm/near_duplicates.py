"""Near-duplicate clustering by an exact Jaccard join on word shingles, using a token-group matrix.

1. Exact duplicates are collapsed, and texts with too little overlap with the corpus are pruned.
2. The rest are partitioned into families of similar texts. Large families are split into slices of
   bounded size, and the family's representative (most typical) text is replicated to every slice.
3. Each slice is self-joined and stored as two groups with their token unions: the core, which is
   connected to the representative, and the remainder. All cores of a family share one label.
4. Groups with different labels that share a rare token are candidate pairs. Each member of one is
   checked against the other's token union for an upper bound on overlap, and the other group's
   members are compared only if some member passes.

No step drops a match; poor partitioning only affects runtime. Cores with the same label are already
connected and are never compared, so a large cluster of near duplicates takes linear time. Shingles
are compared by 64-bit hashes, and full texts by 128-bit digests.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    octet_length,
    pmod,
    row_number,
    sha2,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.blocks import to_utf8_buffers, text_or_empty
from tallyhouse.llm.shingle_sets import SimilarityConfig, build_shingle_sets
from tallyhouse.llm.token_groups import (
    GROUP_DDL,
    TokenGroup,
    find_connecting_edges,
    label_connected_components,
)
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import join_enrich, join_star
from tallyhouse.session import shuffle_partitions
from tallyhouse.storage.scratch import WorkingTable, checkpoint_table, scratch_scope

BLOCK_BYTES = 2**23
SLICE_TEXTS = 2048

# A text with more shared tokens than this counts as multiple texts when sizing slices.
_TOKENS_PER_TEXT = 256


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    slice_texts: int = SLICE_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the cluster's minimum id) per row.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than the
    shingle size forms a single shingle. Null texts and texts with no words match nothing, not even
    their exact duplicates. Long texts are not truncated, and the similarity threshold is inclusive.
    Rows with null ids match normally but never supply the component id. Duplicate rows each produce
    an output row, other columns are ignored, and empty input yields empty output.

    ``block_bytes`` and ``slice_texts`` control task size and do not affect the result.
    """
    row_digests, components = _assign_components(
        docs, similarity, block_bytes, slice_texts
    )
    component_ids = components.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    clusters = checkpoint_table(
        join_enrich(components, component_ids, on="component").select(
            "digest", "size", "component_id"
        )
    )
    return join_enrich(row_digests, clusters, on="digest").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "IF(size = 0, doc_id, component_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
    slice_texts: int = SLICE_TEXTS,
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``cluster_near_duplicates``.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a content
    hash. Rows with no words are deduplicated only on id and text.
    """
    _, components = _assign_components(docs, similarity, block_bytes, slice_texts)
    key = struct("doc_id", "digest")
    canonical_keys = components.groupBy("component").agg(
        min_by(key, struct(isnull("doc_id"), key)).alias("key")
    )
    keyed_docs = docs.select(
        struct("*").alias("row"),
        struct("doc_id", _text_digest().alias("digest")).alias("key"),
    )
    tiebreaker = xxhash64(to_json(col("row").dropFields("text")))
    return (
        keyed_docs.withColumn(
            "place", row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
        )
        .where("place = 1")
        .join(canonical_keys, "key", "left")
        .where(isnotnull("component") | ~coalesce("row.text", lit("")).rlike(r"\S"))
        .select("row.*")
    )


def _text_digest() -> Column:
    return substring(sha2(text_or_empty(), 256), 1, 32)


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int, slice_texts: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest, and each digest's minimum id, shingle count and ``component``."""
    row_digests = checkpoint_table(
        docs.select(
            "doc_id",
            _text_digest().alias("digest"),
            octet_length("text").alias("n_bytes"),
        )
    )
    n_bytes = row_digests.agg(F.sum("n_bytes")).first()[0] or 0
    n_blocks = max(shuffle_partitions(docs.sparkSession), -(-n_bytes // block_bytes))
    texts = docs.select(
        explode(array(_text_digest())).alias("digest"), text_or_empty().alias("text")
    )
    with scratch_scope():
        shingle_sets = checkpoint_table(
            build_shingle_sets(texts, similarity, n_blocks), free_shuffles=True
        )
        roots = _find_component_roots(
            shingle_sets.where(isnotnull("family")), similarity, slice_texts
        )
        components = (
            row_digests.groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
            .join(shingle_sets.select("digest", "size"), "digest")
            .join(roots, "digest", "left")
            .select(
                "digest",
                "doc_id",
                "size",
                coalesce("root", "digest").alias("component"),
            )
        )
        return row_digests.drop("n_bytes"), WorkingTable().replace(components)


def _find_component_roots(
    shingle_sets: DataFrame, similarity: SimilarityConfig, slice_texts: int
) -> DataFrame:
    """Map each non-root ``digest`` to its ``root``, the smallest in its connected component."""
    groups = checkpoint_table(
        _build_token_groups(shingle_sets, similarity, slice_texts)
    )
    pairs = groups.select(inline("edges")).union(
        _find_cross_group_edges(groups, similarity)
    )
    edges = pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS smaller"
    )
    return connected_components(checkpoint_table(edges)).toDF("digest", "root")


def _build_token_groups(
    shingle_sets: DataFrame, similarity: SimilarityConfig, slice_texts: int
) -> DataFrame:
    """Build one row per group: ``label``, ``group``, internal ``edges`` and two rare-token lists.

    The lists are used for prefix filtering: if two texts match, the larger text's ``probes`` share
    a token with the smaller text's ``entries``.
    """
    schema = StructType.fromDDL(
        f"label string, group {GROUP_DDL}, edges array<struct<one string, other string>>,"
        "probes array<long>, entries array<long>"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_slice_groups(members: pa.Table) -> pa.Table:
        members = members.sort_by(
            [("typicality", "descending"), ("digest", "descending")]
        )
        token_bytes, offsets = to_utf8_buffers(members["shared"].combine_chunks())
        digests = members["digest"].to_numpy()
        sizes = members["size"].to_numpy()
        slice_group = TokenGroup.of(
            digests, sizes, np.diff(offsets) // 8, token_bytes.view(np.int64)
        )
        roots = label_connected_components(slice_group.links(slice_group, similarity))
        records = []
        for mask in filter(np.any, (roots == 0, roots != 0)):
            group = slice_group if mask.all() else slice_group.subset(mask)
            pairs = zip(group.digests, digests[roots[mask]])
            min_index_overlap = similarity.least_overlap(group.sizes, group.sizes)
            records.append(
                {
                    "label": group.digests[0],
                    "group": group.to_record(),
                    "edges": [
                        (digest, root) for digest, root in pairs if digest != root
                    ],
                    "probes": group.prefix_tokens(
                        similarity.least_overlap(group.sizes)
                    ),
                    "entries": group.prefix_tokens(min_index_overlap),
                }
            )
        return pa.Table.from_pylist(records, arrow_schema)

    weight = greatest(length("shared") / 8, lit(_TOKENS_PER_TEXT))
    families = shingle_sets.groupBy("family").agg(
        ceil(F.sum(weight) / (slice_texts * _TOKENS_PER_TEXT)).alias("n_slices"),
        F.max(struct("typicality", "digest"))["digest"].alias("typical"),
    )
    large_families = checkpoint_table(families.where("n_slices > 1"))
    representative_slices = when(
        col("digest") == col("typical"), expr("sequence(0, n_slices - 1)")
    )
    hashed_slice = array(pmod(xxhash64("digest"), coalesce("n_slices", lit(1))))
    return (
        join_enrich(shingle_sets, large_families, on="family")
        .select(
            *shingle_sets.columns,
            explode(representative_slices.otherwise(hashed_slice)).alias("slice"),
        )
        .groupBy("family", "slice")
        .applyInArrow(build_slice_groups, schema)
    )


def _find_cross_group_edges(
    groups: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def build_postings(tokens_col: str, label_alias: str) -> DataFrame:
        return groups.selectExpr(
            f"explode({tokens_col}) AS token", f"label AS {label_alias}"
        ).distinct()

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for pair in zip(*batch.columns):
                edges += find_connecting_edges(
                    *(TokenGroup.from_record(g.as_py()) for g in pair), similarity
                )
            if edges:
                yield pa.record_batch(
                    list(map(pa.array, zip(*edges))), ["one", "other"]
                )

    candidates = checkpoint_table(
        join_star(
            build_postings("probes", "prober"),
            {"token": build_postings("entries", "holder")},
        )
        .where("prober != holder")
        .selectExpr(
            "least(prober, holder) AS asking", "greatest(prober, holder) AS asked"
        )
        .distinct()
    )
    groups_by_side = {
        side: groups.selectExpr(f"label AS {side}", f"`group` AS {side}_group")
        for side in candidates.columns
    }
    group_pairs = join_star(candidates, groups_by_side).select(
        "asking_group", "asked_group"
    )
    return group_pairs.mapInArrow(verify_candidates, "one string, other string")
