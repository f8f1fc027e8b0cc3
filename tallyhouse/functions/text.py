"""String comparison and labelling helpers. Trimming removes only leading and trailing U+0020."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, isnull, lit, trim, try_element_at, upper

UNKNOWN = "Unknown"


def normalize_code(text: Column | str) -> Column:
    """Trim and uppercase a code for comparison."""
    return upper(trim(text))


def is_blank(text: Column | str) -> Column:
    """Return whether text is null, empty or only spaces. The result is never null."""
    return isnull(text) | (trim(text) == "")


def map_code_to_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Look up the label for ``code`` in a small mapping, returning null if it is unmapped."""
    entries = [lit(text) for entry in labels.items() for text in entry]
    return try_element_at(create_map(*entries), code)


def quoted(name: str) -> str:
    """Quote and escape a column or table name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Quote and escape text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
