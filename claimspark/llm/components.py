"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.operators.joins import SALT, SizedTable
from claimspark.sources.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in the ``a``-``b`` edges a ``component``, identified by a member node.

    Each round merges every node into its lowest-ranked neighbour. Re-ranking in each round shrinks
    even a long chain by a constant factor, so the number of rounds is logarithmic in its length.
    To limit skew, neighbours are reduced with a map-side minimum before the shuffle, and salted
    joins spread a high-degree node or giant component over several tasks.
    """
    node_mappings: list[SizedTable] = []
    while not node_mappings or not edges.isEmpty():
        node_mappings.append(
            SizedTable.of(_find_min_neighbours(edges, len(node_mappings)))
        )
        edges = checkpoint(_contract_edges(edges, node_mappings[-1]))
    labels = node_mappings.pop()
    for node_mapping in reversed(node_mappings):
        nodes = node_mapping.table.withColumn(SALT, F.col("node"))
        joined_df = labels.renamed("component", "final").join_to(nodes, ["component"])
        component = F.coalesce("final", "component").alias("component")
        labels = SizedTable.of(joined_df.select("node", component))
    return labels.table


def _find_min_neighbours(edges: DataFrame, round_number: int) -> DataFrame:
    # The first round ranks by node ID, so a star centred on its smallest node converges at once.
    rank = (
        (lambda endpoint: F.xxhash64(endpoint, F.lit(round_number)))
        if round_number
        else F.col
    )
    endpoints = [
        F.struct(rank(endpoint).alias("rank"), F.col(endpoint).alias("id"))
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("low")
    )
    return candidates.groupBy("node").agg(F.min("low")["id"].alias("component"))


def _contract_edges(edges: DataFrame, node_mapping: SizedTable) -> DataFrame:
    mapped_edges = edges.withColumn(SALT, F.xxhash64("a", "b"))
    for endpoint, component_col in (("a", "x"), ("b", "y")):
        mapped_edges = node_mapping.renamed(endpoint, component_col).join_to(
            mapped_edges, [endpoint], "inner", origin=edges
        )
    endpoints = F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    return mapped_edges.where(F.col("x") != F.col("y")).select(*endpoints).distinct()
