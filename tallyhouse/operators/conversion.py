"""Type conversion operators for landed columns, whether raw strings or already typed."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructType,
)

from tallyhouse.functions.dates import OnInvalid, date_from_number
from tallyhouse.functions.parsing import (
    try_parse_iso_date,
    try_round,
    try_rounded_number,
)
from tallyhouse.functions.text import is_blank
from tallyhouse.sources.feeds import declared_width

# The ERP's sentinel value for a missing date.
ZERO_DATE = "0000-00-00"

_INT_DIGITS = 10


def cast_columns(table: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Cast string or numeric columns to numeric types, rounding half away from zero.

    Blank strings become null. Any other value that cannot be cast fails the job.
    """
    converted = {}
    for column, target_type in types.items():
        source_type = table.schema[column].dataType
        if source_type == target_type:
            continue
        if _is_lossless_cast(source_type, target_type):
            converted[column] = col(column).cast(target_type.simpleString())
        else:
            convert = try_rounded_number if source_type == StringType() else try_round
            converted[column] = _raise_if_invalid(
                convert(col(column), target_type), column, target_type
            )
    return table.withColumns(converted)


def parse_iso_dates(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse yyyy-mm-dd strings as dates. Blanks become null and invalid values fail the job."""
    cols_to_parse = [
        column for column in columns if table.schema[column].dataType != DateType()
    ]
    return table.withColumns(
        {
            column: _raise_if_invalid(
                try_parse_iso_date(col(column)), column, DateType()
            )
            for column in cols_to_parse
        }
    )


def parse_int_dates(
    table: DataFrame, columns: Sequence[str], on_invalid: OnInvalid = "raise"
) -> DataFrame:
    """Parse positive eight-digit integers as yyyymmdd dates. All other numbers become null."""
    decimal_cols = [
        name for name in columns if isinstance(table.schema[name].dataType, DecimalType)
    ]
    if decimal_cols:
        table = table.withColumns(
            {name: _null_if_fractional(col(name)) for name in decimal_cols}
        )
    return table.withColumns(
        {name: date_from_number(name, on_invalid) for name in columns}
    )


def null_future_dates(table: DataFrame, column: str, cutoff: date) -> DataFrame:
    """Set dates strictly after ``cutoff`` to null."""
    date_col = col(column)
    return table.withColumn(column, when(date_col <= lit(cutoff), date_col))


def null_date_sentinels(table: DataFrame, column: str) -> DataFrame:
    """Cast a date column to string, replacing blanks and the zero-date sentinel with null."""
    text = col(column).cast("string")
    return table.withColumn(column, when(~is_blank(text) & (text != ZERO_DATE), text))


def conform_to_schema(table: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``table`` to the target schema by column name, filling missing columns with null.

    Columns not in the schema and strings longer than their declared width raise an error.
    """
    if extra_cols := [column for column in table.columns if column not in schema.names]:
        raise ValueError(f"The table has no columns {extra_cols}")
    conformed = table.to(schema)
    for column in schema:
        if width := declared_width(column):
            is_valid_length = isnull(column.name) | (length(column.name) <= width)
            message = f"{column.name} holds text of more than {width} characters"
            conformed = conformed.filter(isnull(assert_true(is_valid_length, message)))
    return conformed.select(
        *(col(c.name).alias(c.name, metadata=c.metadata) for c in schema)
    )


def _is_lossless_cast(source_type: DataType, target_type: DataType) -> bool:
    return (
        source_type == IntegerType()
        and isinstance(target_type, DecimalType)
        and target_type.precision - target_type.scale >= _INT_DIGITS
    )


def _null_if_fractional(number: Column) -> Column:
    int_value = number.try_cast("int")
    return when(int_value == number, int_value)


def _raise_if_invalid(converted: Column, column: str, target_type: DataType) -> Column:
    text = col(column).cast("string")
    message = concat(
        lit(f"Cannot convert {column} to {target_type.simpleString()}: "), text
    )
    return coalesce(converted, when(~is_blank(text), raise_error(message)))
