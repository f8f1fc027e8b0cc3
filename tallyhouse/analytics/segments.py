"""Customer segmentation by clustering on recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count_distinct,
    date_diff,
    lit,
    log1p,
    zeroifnull,
)

from tallyhouse.operators.clustering import k_means
from tallyhouse.operators.selection import drop_null_keys
from tallyhouse.storage.scratch import checkpoint_table

_RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def rfm_clusters(sales: DataFrame, num_segments: int = 3) -> DataFrame:
    """Return each customer's RFM features and a ``segment`` numbered by ascending mean spend.

    Features are log-transformed before clustering so that a few very large accounts do not form
    their own segment.
    """
    customers = _compute_rfm_features(sales)
    clustered_df = k_means(
        customers, [log1p(column) for column in _RFM_COLUMNS], num_segments, "cluster"
    )
    cluster_spend = (
        clustered_df.groupBy("cluster").agg(avg("monetary").alias("spend")).collect()
    )
    ranked_clusters = [
        row.cluster
        for row in sorted(cluster_spend, key=lambda row: (row.spend, row.cluster))
    ]
    segment = (
        array_position(lit(ranked_clusters).cast("array<int>"), col("cluster")) - 1
    )
    return clustered_df.select(*customers.columns, segment.cast("int").alias("segment"))


def _compute_rfm_features(sales: DataFrame) -> DataFrame:
    customers = checkpoint_table(
        drop_null_keys(sales, ["sls_cust_id", "sls_order_dt"])
        .groupBy(col("sls_cust_id").alias("customer_id"))
        .agg(
            F.max("sls_order_dt").alias("last_order"),
            count_distinct("sls_ord_num").alias("frequency"),
            zeroifnull(F.sum("sls_sales")).alias("monetary"),
        )
    )
    max_order_date = customers.agg(F.max("last_order")).first()[0]
    recency = date_diff(lit(max_order_date), "last_order")
    return customers.withColumn("recency_days", recency).select(
        "customer_id", *_RFM_COLUMNS
    )
