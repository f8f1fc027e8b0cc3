"""Jobs that run the corpus operators on a folder's ``documents.parquet`` and ``labels.parquet``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import bpe
from tallyhouse.llm.mixing import build_mixture_schedule
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.quality_model import QualityModel, fit_quality
from tallyhouse.llm.quality_rules import evaluate_quality
from tallyhouse.llm.secret_scan import BASE_RULES, scan_secrets
from tallyhouse.llm.token_store import write_tokens
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tallyhouse.storage.scratch import checkpoint_table, create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it meets its language/source thresholds."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = evaluate_quality(read_documents(spark, data_dir))
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out one fifth of the labels."""
    return _held_out_scores(spark, data_dir, fit_toxicity, n_folds=5, held_out_fold=0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out one third of the labels."""
    return _held_out_scores(spark, data_dir, fit_quality, n_folds=3, held_out_fold=1)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mixture schedule with near-uniform source weights."""
    return build_mixture_schedule(read_documents(spark, data_dir))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and a digest."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(read_documents(spark, data_dir), WORD_TOKENIZER).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_token_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read back every row and checksum its token ids.

    Rows are looked up by key. Rows whose id is null or duplicates an earlier row's cannot be found
    that way, so they are read by shard and offset.
    """
    store_dir = output_dir or create_scratch_folder(spark, "tokens")
    store = write_tokens(
        read_documents(spark, data_dir), store_dir, BYTE_TOKENIZER, end_id=0
    )
    locations = store.documents(spark)
    indexed_rows = checkpoint_table(store.locate(locations))
    unindexed_rows = locations.join(indexed_rows, ["shard", "offset"], "left_anti")
    stored_tokens = store.read(indexed_rows.unionByName(unindexed_rows), packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def _held_out_scores(
    spark: SparkSession,
    data_dir: str,
    fit: Callable[[DataFrame, DataFrame], QualityModel | ToxicityModel],
    n_folds: int,
    held_out_fold: int,
) -> DataFrame:
    held_out = crc32(col("doc_id").cast("string")) % n_folds == held_out_fold
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scores = fit(docs, labels.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)
