"""Connected components using the star operations of Kiveris et al. (SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from tallyhouse.operators.joins import join_enrich
from tallyhouse.storage.scratch import WorkingTable


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge per ``node``, pointing to the smallest node in its connected component.

    Input and output edges both run from ``node`` to a ``smaller`` node. The two alternating steps
    never add edges and flatten any chain in a logarithmic number of iterations. Each step is an
    aggregation and a skew-safe join, so a large component never ends up in a single partition.
    """
    unchanged_steps, working_table = 0, WorkingTable()
    step = _link_to_min_neighbour
    next_step = _shortcut_edges
    while unchanged_steps < 2:
        edges = working_table.replace(
            step(edges).groupBy("node", "smaller").agg(bool_or("moved").alias("moved"))
        )
        unchanged_steps = unchanged_steps + 1 if edges.filter("moved").isEmpty() else 0
        step, next_step = next_step, step
    return edges.drop("moved")


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its destination points to, if any."""
    return join_enrich(
        edges, _find_min_neighbours(edges, "smaller"), on="smaller"
    ).selectExpr(
        "node", "coalesce(least, smaller) AS smaller", "least IS NOT NULL AS moved"
    )


def _link_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """Link each node and its other smaller neighbours to its minimum neighbour (small-star)."""
    return join_enrich(
        edges, _find_min_neighbours(edges, "node"), on="node"
    ).selectExpr(
        "IF(smaller = least, node, smaller) AS node",
        "least AS smaller",
        "smaller > least AS moved",
    )


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("smaller").alias("least")
    )
