"""Split CSV files into records, reading blocks in parallel even when values contain line breaks.

A record ends at LF or CRLF outside quotes. Spark's multi-line CSV mode is unsuitable: it reads
each file in a single task, rewrites line breaks inside values and accepts stray quotes.

A line with an odd number of quotes is a boundary line: it opens or closes a multi-line record.
A first pass keeps only the boundary lines and the size of each block. Single-line records are then
parsed within their input partition, and only the lines of multi-line records are shuffled.
"""

from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    format_string,
    isnotnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    row_number,
    shiftright,
    sort_array,
    struct,
    validate_utf8,
    when,
)

from tallyhouse.functions.csv import count_quotes, has_sound_quoting
from tallyhouse.operators.keys import explode_range
from tallyhouse.storage.scratch import checkpoint_table

_BLOCK = ["file_name", "block"]
_LINE = ["file_name", "line_no"]
_BLOCK_METADATA_COLUMNS = ("block", "first_id", "last_id", "lines_before", "odd_before")
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def read_multiline_records(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name``, starting ``line_no`` and ``record_text`` for each non-header record.

    The read fails on an unclosed quote at the end of a file, on an unquoted carriage return that is
    not part of a line ending, and on a header that is not a single, properly quoted line.
    """
    lines = _read_lines(spark, path)
    line_index = checkpoint_table(
        lines.groupBy(
            *_BLOCK, when(col("odd"), struct("id", "value")).alias("odd_line")
        ).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    )
    block_offsets, has_boundary_lines = _compute_block_offsets(line_index)
    numbered_lines = _add_line_numbers(lines, block_offsets)
    records = numbered_lines.filter("NOT odd").select(*_LINE, "value")
    if has_boundary_lines:
        boundary_lines = line_index.filter(isnotnull("odd_line")).select(
            *_BLOCK, "odd_line.*"
        )
        records = _merge_multiline_records(
            records, _add_line_numbers(boundary_lines, block_offsets)
        )

    value = col("value")
    text = col("record_text")
    is_data = col("line_no") > 1
    trimmed = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(
        value
    )
    has_unquoted_cr = text.contains("\r") & regexp_replace(
        text, '"[^"]*+"', ""
    ).contains("\r")
    is_valid_header = ~text.contains("\n") & has_sound_quoting(text)
    row_filter = (
        when(has_unquoted_cr, _raise_parse_error("bad_line_end", text))
        .when(~is_data & ~is_valid_header, _raise_parse_error("bad_header", text))
        .otherwise(is_data)
    )
    # The explode prevents predicate pushdown, which would re-evaluate the trim for each line.
    return records.select(*_LINE, explode(array(trimmed)).alias("record_text")).filter(
        row_filter
    )


def origin() -> Column:
    """Format the file and starting line of a ``read_multiline_records`` row for error messages."""
    return format_string("%s line %d", *_LINE)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    # Both passes must use the same file splits, even if executors are added or removed in between.
    if spark.conf.get(_MIN_PARTITIONS_CONF, None) is None:
        spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    value = col("value")
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("id"),
        (value.contains('"') & (count_quotes(value) % 2 == 1)).alias("odd"),
        validate_utf8(value).alias("value"),
    )


def _compute_block_offsets(line_index: DataFrame) -> tuple[DataFrame, bool]:
    """Return each block's line offsets within its file, and whether any boundary lines exist.

    This collects one row per block, so it is no larger than Spark's own list of file splits.
    """
    stats = line_index.groupBy(*_BLOCK).agg(
        F.min("first_id"), F.max("last_id"), count("odd_line")
    )
    block_rows = sorted(stats.collect())
    offset_rows = []
    for file, blocks in groupby(block_rows, key=lambda row: row.file_name):
        line_offset = boundary_offset = 0
        for _, block, first_id, last_id, boundary_count in blocks:
            metadata = zip(
                _BLOCK_METADATA_COLUMNS,
                (block, first_id, last_id, line_offset, boundary_offset),
            )
            offset_rows.append({"file_name": file, **dict(metadata)})
            line_offset = line_offset + last_id - first_id + 1
            boundary_offset = boundary_offset + boundary_count
        if boundary_offset % 2:
            raise ValueError(
                f"Invalid CSV record in {file}: bad_quoting: a quote is never closed"
            )
    schema = pa.schema(
        {"file_name": pa.string(), **dict.fromkeys(_BLOCK_METADATA_COLUMNS, pa.int64())}
    )
    offsets = line_index.sparkSession.createDataFrame(
        pa.Table.from_pylist(offset_rows, schema)
    )
    return broadcast(offsets), any(row[-1] for row in block_rows)


def _add_line_numbers(lines: DataFrame, block_offsets: DataFrame) -> DataFrame:
    line_no = """IF(id BETWEEN first_id AND last_id, lines_before + id - first_id + 1,
                    raise_error('Changed, or split anew, while being read: ' || file_name))"""
    return lines.join(block_offsets, _BLOCK, "left").withColumn(
        "line_no", expr(line_no)
    )


def _merge_multiline_records(lines: DataFrame, boundary_lines: DataFrame) -> DataFrame:
    """Merge each pair of boundary lines and the lines between them into a single record."""
    boundary_no = col("odd_before") + row_number().over(
        Window.partitionBy(*_BLOCK).orderBy("id")
    )
    parts = boundary_lines.select(
        *_LINE, "value", shiftright(boundary_no + 1, 1).alias("record")
    )
    inner_ranges = checkpoint_table(
        parts.groupBy("file_name", "record")
        .agg(
            (F.min("line_no") + 1).alias("first"), (F.max("line_no") - 1).alias("last")
        )
        .filter("first <= last")
    )
    if not inner_ranges.isEmpty():
        inner_keys = checkpoint_table(
            explode_range(inner_ranges, "first", "last", "line_no")
        )
        parts = parts.unionByName(lines.join(inner_keys, _LINE))
        lines = lines.join(inner_keys, _LINE, "anti")
    sorted_values = sort_array(collect_list(struct("line_no", "value")))["value"]
    aggs = F.min("line_no"), array_join(sorted_values, "\n")
    return lines.union(parts.groupBy("file_name", "record").agg(*aggs).drop("record"))


def _raise_parse_error(reason: str, text: Column) -> Column:
    prefix = concat(lit("Invalid CSV record in "), origin())
    return raise_error(concat_ws(": ", prefix, lit(reason), left(text, lit(200))))
