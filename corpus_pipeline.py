"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, including any extra ones. Handling of nulls, empty and long
texts, ties and duplicate rows is documented on the operator that each stage calls. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from tallyhouse.llm import bpe
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality_rules import filter_quality
from tallyhouse.llm.queries import WORD_TOKENIZER, read_documents
from tallyhouse.llm.secret_scan import redact_secrets
from tallyhouse.storage.scratch import WorkingTable, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id per group."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` without dropping any documents."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones up to 2x. Repeated rows keep their id."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count and the SHA-256 hash of its decoded text."""
    encoded_df = bpe.round_trip(
        docs, WORD_TOKENIZER, carry=("doc_id", "lang", "source")
    )
    return encoded_df.withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "decoded_sha256": sha2("decoded", 256),
        }
    ).drop("decoded")


STAGES = [
    ("quality_rules", keep_good_quality),
    ("ngram_jaccard_join", keep_one_copy),
    ("secret_scan", mask_secrets),
    ("source_mixing", balance_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory.

    A stage's input and intermediate tables are released once its output is written.
    """
    docs = read_documents(spark, sf_dir)
    working_table = WorkingTable()
    for _, stage in STAGES:
        with scratch_scope():
            docs = working_table.replace(stage(spark, docs, sf_dir))
    return docs
