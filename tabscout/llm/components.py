"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscout.llm.joins import Lookup, materialize_with_size
from tabscout.runtime import materialize


def connected_components(edges: DataFrame) -> Lookup:
    """Map each node in the edge list ``(node, other)`` to a ``component``, identified by one of its node ids.

    Each iteration merges every node into the node with the smallest hash within two hops. This shrinks any graph by a
    constant factor on average and contracts a star in one pass. Neighbours are only aggregated to a minimum, so
    adjacency lists are never collected.
    """
    edges = materialize(edges)
    mappings = [_merge_step(edges, 0)]
    while True:
        edges = relabel_nodes(
            relabel_nodes(edges, mappings[-1], "node", "other"),
            mappings[-1],
            "other",
            "node",
        )
        endpoints = F.least("node", "other").alias("node"), F.greatest(
            "node", "other"
        ).alias("other")
        edges, n_edges = materialize_with_size(
            edges.filter(F.col("node") != F.col("other")).select(*endpoints).distinct(),
            F.lit(1),
        )
        if not n_edges:
            break
        mappings.append(_merge_step(edges, len(mappings)))

    components = mappings.pop()
    while mappings:
        components = compose_mappings(mappings.pop(), components)
    return components


def relabel_nodes(
    df: DataFrame, components: Lookup, column: str, salt_col: str
) -> DataFrame:
    """Replace the node ids in ``column`` with their component ids. Unmapped nodes keep their own id."""
    rows = df.select(F.struct("*").alias("row"), F.col(column).alias("node"))
    rows = components.attach(rows, f"row.{salt_col}", "left")
    return rows.select(
        F.col("row").withField(column, F.coalesce("component", "node")).alias("row")
    ).select("row.*")


def compose_mappings(first: Lookup, second: Lookup) -> Lookup:
    """Return a single node mapping equivalent to applying ``first`` and then ``second``."""
    relabeled = relabel_nodes(first.table, second, "component", "node")
    return Lookup(
        relabeled.unionByName(first.attach(second.table, "node", "left_anti")), ["node"]
    )


def _merge_step(edges: DataFrame, iteration: int) -> Lookup:
    directed_edges = edges.select("node", "other").union(edges.select("other", "node"))

    def find_min_neighbours(candidates: DataFrame) -> Lookup:
        candidates = candidates.select(
            "node", F.explode(F.array("node", "other")).alias("offer")
        )
        min_hash_node = F.min_by("offer", F.xxhash64(F.lit(iteration), "offer"))
        return Lookup(
            candidates.groupBy("node").agg(min_hash_node.alias("component")), ["node"]
        )

    return find_min_neighbours(
        relabel_nodes(
            directed_edges, find_min_neighbours(directed_edges), "other", "node"
        )
    )
