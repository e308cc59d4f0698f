"""Connected components of an edge table, computed by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from halfstar.storage.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``component`` (the smallest connected id) for each row connected to a smaller id.

    ``pairs`` holds the edges as ``row_id`` and ``other_id``. Each iteration hooks every row onto its smallest
    neighbour and contracts the resulting trees, so the iteration count is logarithmic in the component size. Every
    join is against a materialized table, so that Spark can split the skewed key of a hub node across many tasks.
    """
    edges, labels = _normalize_edges(pairs), None
    while True:
        roots = _compress_paths(
            materialize(
                edges.groupBy("row_id").agg(F.min("other_id").alias("component"))
            )
        )
        labels = (
            roots
            if labels is None
            else materialize(relabel(labels, "component", roots).unionByName(roots))
        )
        edges = materialize(
            _normalize_edges(
                relabel(relabel(edges, "row_id", roots), "other_id", roots)
            ).distinct()
        )
        if not edges.count():
            return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the row ids in ``column`` with their component labels, leaving unlabelled ids unchanged."""
    label_lookup = labels.select(
        col("row_id").alias(column), col("component").alias("_label")
    )
    return (
        df.join(label_lookup, column, "left")
        .withColumn(column, coalesce("_label", column))
        .select(df.columns)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("row_id <> other_id").selectExpr(
        "greatest(row_id, other_id) AS row_id", "least(row_id, other_id) AS other_id"
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    while True:
        compressed = materialize(
            relabel(
                parents.withColumn("parent", col("component")), "component", parents
            )
        )
        parents = compressed.select("row_id", "component")
        if not compressed.filter("component <> parent").count():
            return parents
