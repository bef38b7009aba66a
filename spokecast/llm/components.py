"""Connected components by repeated hooking and shortcutting (Liu and Tarjan 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokecast.operators.skew import join_lookup_table
from spokecast.sources.tables import Materializer


def connected_components(
    input_edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return ``(doc_id, component_id)`` for each id connected to a smaller one by edges ``(a, b)``.

    Each iteration hooks every node to its smallest neighbour, shortcuts parent pointers by one
    step, and moves all other edges to the parents. The edge count never grows, and long chains
    halve in length.
    """
    edges = input_edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS peer"
    )
    while True:
        parents = materializer(edges.groupBy("node").agg(F.min("peer").alias("parent")))
        edges_with_parents = join_lookup_table(
            join_lookup_table(edges, parents, ["node"]),
            parents.toDF("peer", "above"),
            ["peer"],
        )
        rewired_edges = edges_with_parents.selectExpr(
            "if(peer = parent, node, parent) AS a",
            "coalesce(above, peer) AS b",
            "peer != parent OR above IS NOT NULL AS moved",
        )
        edges = materializer(
            rewired_edges.filter("a != b").selectExpr(
                "greatest(a, b) node", "least(a, b) peer", "moved"
            )
        )
        if edges.filter("moved").count() == 0:
            return parents.toDF("doc_id", "component_id")
