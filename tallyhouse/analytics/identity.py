"""Identity resolution: group the customer ids that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trim

from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import join_enrich, join_star
from tallyhouse.operators.selection import drop_null_keys
from tallyhouse.storage.scratch import checkpoint_table


def resolve_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Map each customer id to its identity group's smallest id and size.

    Ids are grouped if their records share a trimmed customer number, directly or transitively.
    Edges link each id only to the smallest id for that number, avoiding all-pairs links. The many
    ids with no shared number are excluded from the connected components computation.
    """
    records = drop_null_keys(raw_customers, ["cst_id"])
    customer_numbers = records.select("cst_id", trim("cst_key").alias("number")).filter(
        "number <> ''"
    )
    shared_numbers = (
        customer_numbers.groupBy("number")
        .agg(F.min("cst_id").alias("smaller"), F.max("cst_id").alias("largest"))
        .filter("smaller < largest")
    )
    edges = checkpoint_table(
        join_star(customer_numbers, {"number": shared_numbers})
        .selectExpr("cst_id AS node", "smaller")
        .filter("smaller < node")
        .distinct()
    )
    non_master_ids = connected_components(edges).toDF("cst_id", "master_id")
    group_sizes = non_master_ids.groupBy("master_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = join_enrich(non_master_ids, group_sizes, on="master_id").unionByName(
        group_sizes.withColumn("cst_id", col("master_id"))
    )
    return (
        records.select("cst_id")
        .distinct()
        .join(members, "cst_id", "left")
        .select(
            "cst_id",
            coalesce("master_id", "cst_id").alias("master_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
