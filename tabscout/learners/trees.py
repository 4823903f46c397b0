"""The node table used to represent, score and persist tree ensembles. Each row is a *shard* of bounded size.

A shard's ``column``, ``threshold``, ``gain`` and ``child`` arrays have one entry per node, with the ``n_roots`` roots
first. A split routes a row to node ``child + 1`` if its numeric value exceeds the threshold, or if its category code is
the next integer above the threshold, and to ``child`` otherwise. A ``LEAF`` node has *votes*, stored in ``leaf``,
``label`` and ``share``. An ``ONWARD`` node points to the root of a shard one ``tier`` down, whose ``part`` is given by
the node's entry in ``onward``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabscout.operators.records import Record

LEAF, ONWARD = -1, -2
SHARDS = """set_id bigint, part bigint, tier int, n_classes int, n_numbers int, n_roots int,
    column array<int>, threshold array<double>, gain array<double>, child array<int>, onward array<bigint>,
    leaf array<int>, label array<int>, share array<double>"""

PATHS_PER_STEP = 2**16


def explode_nodes(df: DataFrame) -> DataFrame:
    """Explode shards into one row per ``node`` so that trees can be inspected with SQL."""
    fields = F.posexplode(F.arrays_zip("column", "threshold", "gain", "child")).alias(
        "node", "fields"
    )
    return (
        df.select("set_id", "part", "tier", "n_numbers", fields)
        .select("*", "fields.*")
        .drop("fields")
    )


def importances(df: DataFrame) -> DataFrame:
    """Compute each feature's share of its set's total split gain, keyed by ``column`` and category ``code``."""
    code = (
        F.when(F.col("column") >= F.col("n_numbers"), F.ceil("threshold").cast("int"))
        .otherwise(0)
        .alias("code")
    )
    gains_df = (
        explode_nodes(df)
        .filter("child >= 0")
        .groupBy("set_id", "column", code)
        .agg(F.sum("gain").alias("gain"))
    )
    gain_share = F.try_divide("gain", F.sum("gain").over(Window.partitionBy("set_id")))
    return gains_df.select("set_id", "column", "code", gain_share.alias("importance"))


def merge_shards(shards: pa.Table) -> Record:
    """Merge all shards of a forest into one, replacing each ``ONWARD`` node with the root it points to."""
    shards = shards.sort_by([("tier", "ascending"), ("part", "ascending")])
    lists = {
        field.name: shards[field.name].combine_chunks()
        for field in shards.schema
        if pa.types.is_list(field.type)
    }
    flat = {name: array.flatten().to_numpy() for name, array in lists.items()}
    n_nodes, n_onward, n_votes = (
        lists[name].value_lengths().to_numpy() for name in ("child", "onward", "leaf")
    )
    part, tier, n_roots = (
        shards[name].to_numpy() for name in ("part", "tier", "n_roots")
    )
    starts = n_nodes.cumsum() - n_nodes
    child = flat["child"]
    offset, old_idx = starts.repeat(n_nodes), np.arange(len(child))
    is_root = old_idx - offset < n_roots.repeat(n_nodes)
    is_top_tier = (tier == 0).repeat(n_nodes)
    retained_idx = np.concatenate(
        [np.flatnonzero(is_root & is_top_tier), np.flatnonzero(~is_root)]
    )

    part_order = part.argsort()
    target_part = flat["onward"][child[(n_onward > 0).repeat(n_nodes)] == ONWARD]
    shard_idx = part_order.take(
        part.searchsorted(target_part, sorter=part_order), mode="clip"
    )
    # A part that failed to fit is missing, so the node that points to it becomes a leaf with no votes.
    old_idx[child == ONWARD] = np.where(
        part[shard_idx] == target_part, starts[shard_idx], old_idx[child == ONWARD]
    )
    old_idx, new_idx = old_idx[retained_idx], np.zeros(len(child), int)
    new_idx[retained_idx] = new_idx[old_idx] = np.arange(len(retained_idx))
    leaf = new_idx[flat["leaf"] + starts.repeat(n_votes)]
    leaf_order = leaf.argsort(kind="stable")
    return {
        **{
            name: shards[name][0].as_py()
            for name in ("set_id", "part", "tier", "n_classes", "n_numbers")
        },
        **{name: flat[name][old_idx] for name in ("column", "threshold", "gain")},
        **{
            "leaf": leaf[leaf_order],
            "label": flat["label"][leaf_order],
            "share": flat["share"][leaf_order],
        },
        "child": np.where(
            child[old_idx] >= 0, new_idx[(offset + child.clip(min=0))[old_idx]], LEAF
        ),
        "n_roots": n_roots[tier == 0].sum(),
        "onward": [],
    }


def walk(shard: Record, x: np.ndarray) -> Iterator[np.ndarray]:
    """Traverse the trees and yield the terminal nodes for each chunk of encoded rows, indexed by row and root."""
    column = shard["column"].astype(int)
    child = shard["child"].astype(int)
    low = shard["threshold"]
    high = (
        np.where(column < shard["n_numbers"], np.inf, low + 1)
        if x.shape[1] > shard["n_numbers"]
        else None
    )
    n_roots = shard["n_roots"]
    chunk_size = max(1, PATHS_PER_STEP // n_roots)
    for start in range(0, len(x), chunk_size):
        chunk = x[start : start + chunk_size]
        path_nodes = np.tile(np.arange(n_roots), len(chunk))
        active = np.flatnonzero(child.take(path_nodes) >= 0)
        node = path_nodes[active]
        offset = active // n_roots * x.shape[1]
        values = chunk.ravel()
        while len(active):
            value = values.take(offset + column.take(node))
            go_right = (
                value > low.take(node)
                if high is None
                else (value > low.take(node)) & (value <= high.take(node))
            )
            path_nodes[active] = node = child.take(node) + go_right
            (internal_idx,) = (child.take(node) >= 0).nonzero()
            if len(internal_idx) < len(active):
                active = active.take(internal_idx)
                offset = offset.take(internal_idx)
                node = node.take(internal_idx)
        yield path_nodes.reshape(len(chunk), n_roots)


def votes(
    shard: Record, x: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each ``walk`` chunk, yield every row's terminal nodes, vote totals by label and number of voting trees."""
    n_outputs = max(shard["n_classes"], 1)
    votes_per_node = np.bincount(shard["leaf"], minlength=len(shard["child"]))
    end_offsets = votes_per_node.cumsum()
    for nodes in walk(shard, x):
        vote_counts = votes_per_node.take(nodes)
        vote_idx = (end_offsets.take(nodes.ravel()) - vote_counts.cumsum()).repeat(
            vote_counts.ravel()
        )
        vote_idx += np.arange(len(vote_idx))
        output_idx = (np.arange(len(nodes)) * n_outputs).repeat(
            vote_counts.sum(axis=1)
        ) + shard["label"].take(vote_idx)
        totals = np.bincount(
            output_idx, shard["share"].take(vote_idx), len(nodes) * n_outputs
        )
        yield nodes, totals.reshape(-1, n_outputs), np.count_nonzero(
            vote_counts, axis=1
        )
