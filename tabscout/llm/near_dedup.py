"""Near-duplicate detection: circulant MinHash, LSH banding, exact Jaccard checks and connected components.

Candidate pairs are never materialized, since a cluster of n near-duplicates would produce n² of them:

1. Each distinct text becomes a *node* with one bucket per band. Exact duplicates add no further cost.
2. Buckets with the same minimum node form a *cell*, so a text is shuffled once per cell rather than once per band.
3. A cell that fits in one *block* goes to a single task, which compares its texts and returns a spanning forest.
4. An *oversized* cell is first pruned of texts that provably match no other member. The rest is split into blocks,
   each with a copy of the cell's most central text (the *hub*), which connects a large cluster across blocks.
5. Texts still outside an oversized cell's main component are compared with all its other members, two blocks per task.
   No candidate is missed, and only this remainder needs superlinear work.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscout.llm.batches import map_texts
from tabscout.llm.components import (
    compose_mappings,
    connected_components,
    relabel_nodes,
)
from tabscout.llm.documents import text_digest, packed, text_or_empty, unpack_columns
from tabscout.llm.joins import Lookup
from tabscout.llm.minhash import SHINGLES_TYPE, SKETCH_TYPE, MinHash
from tabscout.runtime import materialize, get_parallelism

# Approximate block capacity in texts and in shingles; whichever limit is reached first applies.
BLOCK_TEXTS = 128
BLOCK_SHINGLES = 400_000
# Computing signatures takes many passes over the input, so each slice should fit in the CPU cache.
SKETCH_SLICE_BYTES = 1 << 18


def mark_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id reachable through similar texts) and ``kept``.

    A row is kept if ``component_id`` equals its id. Texts without words, including nulls, never match anything, even
    each other. Null ids sort last, so ``component_id`` is null only if every id in the component is null.
    Long texts are not truncated, duplicate rows get identical results, and empty input returns no rows. Other columns
    are preserved unless an output column has the same name.
    """
    clusters = _find_duplicate_clusters(docs, minhash).select(
        "digest", "n_rows", "n_shingles", "component_id"
    )
    marked = Lookup(clusters, ["digest"], demand="n_rows", shuffled=True).attach(
        _with_digest(docs), "row.doc_id"
    )
    doc_id = F.col("row.doc_id")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        doc_id
    )
    marked = marked.withColumns(
        {"component_id": component_id, "kept": doc_id.eqNullSafe(component_id)}
    )
    return unpack_columns(marked, "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the row with the smallest id in each component, plus all rows without words.

    If several rows tie for that id, including duplicate rows, exactly one is kept. All columns are unchanged.
    """
    duplicates = _find_duplicate_clusters(docs, minhash).filter(
        (F.col("n_shingles") > 0) & (F.col("is_linked") | (F.col("n_rows") > 1))
    )
    duplicates = Lookup(
        duplicates.select("digest", "n_rows", "component_id", "leads"),
        ["digest"],
        demand="n_rows",
    )
    marked = duplicates.attach(_with_digest(docs), "row.doc_id", "left")
    # A plain equality on the ids would become a join key and prevent the two union branches from sharing a shuffle.
    is_leader = F.col("leads") & F.col("row.doc_id").eqNullSafe(F.col("component_id"))
    role = F.when(F.col("leads").isNull(), "alone").when(is_leader, "leader")
    singletons = marked.filter(role == "alone")
    leaders = marked.filter(role == "leader").dropDuplicates(["digest"])
    return singletons.union(leaders).select("row.*")


def _with_digest(docs: DataFrame) -> DataFrame:
    return packed(docs, digest=text_digest(text_or_empty()))


def _find_duplicate_clusters(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per distinct text, with its component's smallest id. ``leads`` flags the text with that id."""
    rows = docs.select("doc_id", "text", text_digest(text_or_empty()).alias("digest"))
    nodes = materialize(
        map_texts(rows, "sketch", minhash.sketch, SKETCH_TYPE, SKETCH_SLICE_BYTES)
        .groupBy("digest", "sketch.n_shingles", "sketch.buckets")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _get_cell_members(nodes)
    components = _find_connected_components(
        members, _build_candidate_text_lookup(rows, nodes, members), minhash
    )

    nodes = components.attach(nodes.drop("buckets"), "node", "left")
    nodes = nodes.withColumn("is_linked", F.col("component").isNotNull())
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "digest")
    leaders = (
        nodes.filter("is_linked")
        .groupBy("component")
        .agg(F.min(sort_key).alias("leader"), F.count("*").alias("size"))
    )
    nodes = nodes.withColumn("component", F.coalesce("component", "node"))
    leader = F.coalesce("leader", sort_key)
    return (
        Lookup(leaders, ["component"], demand="size")
        .attach(nodes, "node", "left")
        .withColumns(
            {"component_id": leader.first_id, "leads": leader.digest == F.col("digest")}
        )
    )


def _get_cell_members(nodes: DataFrame) -> DataFrame:
    """Return each cell's nodes. ``pull`` sums a node's bucket sizes and is highest for a cluster's original text."""
    node_buckets = nodes.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("cell"), F.count("*").alias("size")
    )
    shared_buckets = Lookup(
        buckets.filter(F.col("size") > 1), ["bucket"], demand="size"
    )
    members = shared_buckets.attach(node_buckets, "node").groupBy("node", "n_shingles")
    members = members.agg(
        F.collect_set("cell").alias("cells"), F.sum("size").alias("pull")
    )
    return materialize(
        members.select(F.explode("cells").alias("cell"), "node", "n_shingles", "pull")
    )


def _build_candidate_text_lookup(
    rows: DataFrame, nodes: DataFrame, members: DataFrame
) -> Lookup:
    """Build a text lookup for the nodes that share a bucket with another node."""
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "digest", "node", "first_id", "n_rows"
    )
    texts = Lookup(candidates, ["digest"], demand="n_rows").attach(rows, "doc_id")
    texts = texts.filter(F.col("doc_id").eqNullSafe(F.col("first_id")))
    texts = texts.select("node", F.make_valid_utf8("text").alias("text")).distinct()
    return Lookup(texts, ["node"], shuffled=True)


def _find_connected_components(
    members: DataFrame, texts: Lookup, minhash: MinHash
) -> Lookup:
    def verify_and_cluster(assignments: DataFrame) -> Lookup:
        blocks = texts.attach(assignments, "task").repartition(
            get_parallelism(assignments.sparkSession), "cell", "task"
        )
        blocks = blocks.drop("node").groupBy("cell", "task")
        edges = blocks.applyInArrow(
            lambda block: minhash.confirm(block), "node bigint, other bigint"
        )
        return connected_components(edges)

    cell_sizes = members.groupBy("cell").agg(
        _block_count().alias("blocks"), F.count("*").alias("size")
    )
    oversized = Lookup(cell_sizes.filter(F.col("blocks") > 1), ["cell"], demand="size")
    assignments = oversized.attach(members, "node", "left_anti").select(
        "cell", F.lit(0).cast("long").alias("task"), "node"
    )
    if oversized.is_empty:
        return verify_and_cluster(assignments.withColumn("component", F.col("node")))

    candidates = _filter_by_shingle_overlap(
        oversized.attach(members, "node", "left_semi"), texts, minhash
    )
    hub = F.max_by(
        "node", F.struct("pull", F.col("n_shared") - F.col("n_shingles"), "node")
    )
    cells = candidates.groupBy("cell").agg(
        _block_count().alias("blocks"), hub.alias("hub"), F.count("*").alias("size")
    )
    cells = Lookup(cells, ["cell"], demand="size")
    candidates = cells.attach(candidates, "node")
    non_hubs = candidates.filter(F.col("node") != F.col("hub")).select(
        "cell", _block_id("blocks"), "node"
    )
    hubs = cells.table.select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), "hub"
    )
    components = verify_and_cluster(
        assignments.union(non_hubs).union(hubs).withColumn("component", F.col("node"))
    )

    assignments = _assign_remaining_comparisons(
        candidates.filter(F.col("blocks") > 1), components
    )
    return (
        components
        if assignments is None
        else compose_mappings(components, verify_and_cluster(assignments))
    )


def _block_count(condition: Column | None = None) -> Column:
    """Return an aggregate for the number of blocks the members need, optionally filtered by ``condition``."""
    cost = F.least(
        F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_TEXTS)),
        F.lit(BLOCK_SHINGLES),
    )
    return F.ceil(
        F.sum(cost if condition is None else cost * condition.cast("int"))
        / BLOCK_SHINGLES
    )


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("cell", "node"), F.col(block_count_col))


def _filter_by_shingle_overlap(
    members: DataFrame, texts: Lookup, minhash: MinHash
) -> DataFrame:
    """Keep the members of oversized cells that share enough shingles with others to possibly match one.

    Pages with a common passage collide in buckets without being similar, but can be pruned by their unique shingles:
    an overlap is at most ``n_shared``, and p percent similarity requires p / (100 + p) of the two sizes combined.
    """
    member_texts = texts.attach(members.select("node").distinct(), "node")
    unique_shingle_counts = (
        map_texts(member_texts, "shingles", minhash.shingle_lists, SHINGLES_TYPE)
        .select("node", F.explode_outer("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .count()
    )
    min_percent = minhash.min_percent
    n_shared = F.col("n_shared")
    n_shingles = F.col("n_shingles")
    members = Lookup(unique_shingle_counts, ["node"]).attach(members, "cell", "left")
    members = members.withColumn(
        "n_shared", n_shingles - F.coalesce("count", F.lit(0))
    ).drop("count")
    members = members.filter(100 * n_shared >= min_percent * n_shingles)
    cells = members.groupBy("cell").agg(
        F.min(n_shingles).alias("fewest"), F.count("*").alias("size")
    )
    members = Lookup(cells.filter(F.col("size") > 1), ["cell"], demand="size").attach(
        members, "node"
    )
    members = members.filter(
        (100 + min_percent) * n_shared >= min_percent * (n_shingles + F.col("fewest"))
    )
    return materialize(members.drop("fewest", "size"))


def _assign_remaining_comparisons(
    members: DataFrame, components: Lookup
) -> DataFrame | None:
    """Build tasks pairing each block of unmatched nodes (outside the hub's component) with its cell's other blocks."""
    members = members.select(
        "cell", "node", "n_shingles", "hub", F.col("node").alias("component")
    )
    members = relabel_nodes(
        relabel_nodes(members, components, "component", "cell"),
        components,
        "hub",
        "node",
    )
    is_unmatched = F.col("component") != F.col("hub")
    cells = members.groupBy("cell").agg(
        _block_count(is_unmatched).alias("strays"),
        _block_count(~is_unmatched).alias("settled"),
        F.count("*").alias("size"),
    )
    cells = Lookup(cells.filter(F.col("strays") > 0), ["cell"], demand="size")
    if cells.is_empty:
        return None

    n_blocks = F.col("strays") + F.col("settled")
    block_id = F.when(is_unmatched, _block_id("strays")).otherwise(
        F.col("strays") + _block_id("settled")
    )
    partner_ids = F.sequence(
        F.lit(0), F.when(is_unmatched, n_blocks).otherwise(F.col("strays")) - 1
    )
    assignments = (
        cells.attach(members, "node")
        .withColumn("own", block_id)
        .withColumn("partner", F.explode(partner_ids))
    )
    # Texts within a block are compared in every task that includes the block, so self-pairs can be skipped.
    task_id = F.least("own", "partner") * n_blocks + F.greatest("own", "partner")
    return assignments.filter(F.col("own") != F.col("partner")).select(
        "cell", task_id.alias("task"), "node", "component"
    )
