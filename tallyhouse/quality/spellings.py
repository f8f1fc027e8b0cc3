"""Value frequencies of coded columns, used to detect new variants before they distort reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators.selection import union_all
from tallyhouse.silver import repairing
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import Tables

# Maps each coded column to its feed and the row-level profile A transform that standardizes it.
_CODED_COLUMNS = {
    "cst_marital_status": (feeds.CUSTOMERS, repairing.clean_customer_records),
    "cst_gndr": (feeds.CUSTOMERS, repairing.clean_customer_records),
    "prd_line": (feeds.PRODUCTS, repairing.clean_product_versions),
    "gen": (feeds.DEMOGRAPHICS, repairing.demographics),
    "cntry": (feeds.LOCATIONS, repairing.locations),
}


def code_spellings(bronze: Tables) -> DataFrame:
    """Return each coded column's distinct raw values with their profile A label and row count."""
    return union_all(
        clean(bronze(feed).withColumn("raw_value", col(column)))
        .groupBy(
            lit(feed).alias("table_name"),
            lit(column).alias("column_name"),
            "raw_value",
            col(column).alias("label"),
        )
        .agg(count("*").alias("row_count"))
        for column, (feed, clean) in _CODED_COLUMNS.items()
    )
