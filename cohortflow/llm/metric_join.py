"""Exact set similarity self-join under Jaccard distance, using recursive Voronoi partitioning.

Jaccard distance is a metric. Each region samples a few members as pivots and assigns every member to
its nearest pivot's region. If a member is within radius r of a member of another region, the triangle
inequality puts that region's pivot at most 2r further away than its own, so it is also replicated to
the lower-indexed regions within that window. Regions are split recursively until they are small or
too dense for a split to reduce the work (Jacox and Samet, 2008; Silva and Reed, 2012).

Splitting does not help with large clusters of near-duplicates. By the triangle inequality, all members
within r/2 of a common centre are linked, so they are counted as a clique without pairwise comparison.

Each pair is evaluated exactly once. Members that share a value in ``marks`` are not compared: pairs of
replicas are handled in one of their home regions, and pairs within a clique are counted by the clique.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.arrays import find_run_starts
from cohortflow.llm.frames import Materialiser, eval_once, get_shuffle_partitions
from cohortflow.operators.reshape import union_all

MAX_PIVOTS = 8
MAX_LEAF_MEMBERS = 32
# Approximate maximum load of each of the two blocks a task compares. A member's load is its element
# count plus a fixed overhead for its row of the comparison matrix.
MAX_BLOCK_LOAD = 1_000_000
_LOAD_PER_MEMBER = 1_000
# Hash partitioning distributes tiles unevenly; several tiles per partition reduce the skew.
_TILES_PER_PARTITION = 4
# Split a region only if at most this fraction of its candidate pairs remains.
_MAX_SPLIT_COST_RATIO = 0.75
_MAX_MATRIX_CELLS = 2**22

_MEMBER_COLUMNS = ("node", "weight", "elements")
# Non-negative marks are reserved for callers. -1 and -2 identify the two sides of a tile, replica
# marks count down from there, and clique marks count up from the minimum long.
_LOWER_SIDE = -1
_UPPER_SIDE = -2
_FIRST_CLIQUE = -(2**63)


def _jaccard_distance(left: Column, right: Column) -> Column:
    intersection_size = F.size(F.array_intersect(left, right))
    return eval_once(
        intersection_size,
        lambda overlap: 1 - overlap / (F.size(left) + F.size(right) - overlap),
    )


def _append_mark_if(condition: Column, mark: Column) -> Column:
    return (
        F.when(condition, F.array_append("marks", mark.cast("long")))
        .otherwise(F.col("marks"))
        .alias("marks")
    )


def _sample_pivots(members: DataFrame, depth: int) -> DataFrame:
    """Sample up to ``MAX_PIVOTS`` pivots per region, taking the lowest-hash member of each hash bucket."""
    node_hash = F.xxhash64("node", F.lit(depth))
    sampled = members.groupBy("region", F.pmod(node_hash, F.lit(MAX_PIVOTS))).agg(
        F.min_by("elements", node_hash).alias("pivot")
    )
    return sampled.groupBy("region").agg(
        F.sort_array(F.collect_list("pivot")).alias("pivots")
    )


def voronoi_split(
    members: DataFrame, pivots: DataFrame, radius: float, depth: int
) -> DataFrame:
    """Assign each member to the nearest cell of its ``parent`` region and replicate it to earlier cells in its window."""
    distances = F.transform(
        "pivots", lambda pivot: _jaccard_distance(F.col("elements"), pivot)
    )

    def assign_cells(pivot_distances: Column) -> Column:
        min_distance = F.array_min(pivot_distances)
        home_cell = (F.array_position(pivot_distances, min_distance) - 1).cast("int")
        cells = F.filter(
            F.sequence(F.lit(0), home_cell),
            lambda cell: pivot_distances[cell] - min_distance <= 2 * radius + 1e-9,
        )
        return F.transform(
            cells,
            lambda cell: F.struct(
                cell.alias("cell"), (cell != home_cell).alias("visits")
            ),
        )

    assigned = members.join(pivots, "region").select(
        "region",
        "marks",
        *_MEMBER_COLUMNS,
        F.inline(eval_once(distances, assign_cells)),
    )
    return assigned.select(
        F.col("region").alias("parent"),
        F.concat_ws("/", "region", "cell").alias("region"),
        _append_mark_if(F.col("visits"), F.lit(_UPPER_SIDE - 1 - depth)),
        *_MEMBER_COLUMNS,
    )


def _compute_group_sizes(members: DataFrame, *key: str) -> DataFrame:
    load = F.sum(F.size("elements") + _LOAD_PER_MEMBER)
    return members.groupBy(*key).agg(F.count("*").alias("members"), load.alias("load"))


def _find_cliques(
    members: DataFrame, radius: float, materialise: Materialiser
) -> DataFrame:
    """Return ``root`` and ``partners`` for each node within half the radius of the centre of one of its regions.

    A region's centre is the set of elements present in a majority of its pivots.
    """
    majority_offset = F.floor(F.size("pivots") / 2).cast("int")
    sorted_elements = F.sort_array(F.flatten("pivots"))
    centre = eval_once(
        sorted_elements,
        lambda elements: F.filter(
            elements, lambda x, i: x == F.get(elements, i + majority_offset)
        ),
    )
    centres = materialise(
        _sample_pivots(members, 0).select(
            "region", F.array_distinct(centre).alias("centre")
        )
    )
    central_members = members.join(centres, "region").filter(
        _jaccard_distance(F.col("elements"), F.col("centre")) < radius / 2 - 1e-9
    )
    nodes = materialise(
        central_members.groupBy("node", "weight").agg(F.min("region").alias("clique"))
    )
    cliques = materialise(
        nodes.groupBy("clique").agg(
            F.min("node").alias("root"), F.sum("weight").alias("total")
        )
    )
    partner_weight = F.col("total") - F.col("weight")
    return (
        nodes.join(cliques, "clique")
        .filter(partner_weight > 0)
        .select("node", "root", partner_weight.alias("partners"))
    )


def _assign_tiles(
    members: DataFrame, sizes: DataFrame, block_load: int, materialise: Materialiser
) -> DataFrame:
    """Assign members of the regions in ``sizes`` to tiles, each a whole region or two blocks of an oversized one.

    Members with an oversized region's most common mark go in separate blocks, which need not be compared to each other.
    """
    oversized_region_members = members.join(
        sizes.filter(F.col("load") > block_load), "region", "left_semi"
    )
    mark_sizes = _compute_group_sizes(
        oversized_region_members.withColumn("mark", F.explode("marks")),
        "region",
        "mark",
    )
    top_marks = mark_sizes.groupBy("region").agg(
        F.max(F.struct("load", "members", "mark")).alias("apart")
    )
    top_mark_stats = {
        name: F.coalesce(f"apart.{name}", F.lit(0)) for name in ("members", "load")
    }

    def count_blocks(n_members: Column, load: Column) -> Column:
        return F.least(n_members, F.ceil(load / block_load))

    layouts = sizes.join(top_marks, "region", "left").select(
        "region",
        "apart.mark",
        count_blocks(
            F.col("members") - top_mark_stats["members"],
            F.col("load") - top_mark_stats["load"],
        ).alias("mixed"),
        count_blocks(*top_mark_stats.values()).alias("separate"),
    )
    has_top_mark = F.array_contains("marks", F.col("mark"))
    node_hash = F.xxhash64("node")
    n_mixed = F.col("mixed")
    block = F.when(has_top_mark, n_mixed + F.pmod(node_hash, "separate")).otherwise(
        F.pmod(node_hash, n_mixed)
    )
    other_blocks = F.sequence(
        F.lit(0),
        F.when(has_top_mark, n_mixed).otherwise(n_mixed + F.col("separate")) - 1,
    )
    paired = members.join(
        materialise(layouts.filter(n_mixed > 0)), "region"
    ).withColumn("other", F.explode(other_blocks))
    other_block = F.col("other")
    return paired.select(
        F.concat_ws(
            ":", "region", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        _append_mark_if(
            block != other_block,
            F.when(block < other_block, _LOWER_SIDE).otherwise(_UPPER_SIDE),
        ),
        *_MEMBER_COLUMNS,
    )


def _balanced_block_load(sizes: DataFrame) -> int:
    """Return the block load that spreads all pairwise comparisons evenly over the target number of tiles."""
    total_cost = (
        sizes.filter(F.col("members") > 1).agg(F.sum(F.pow("load", 2) / 2)).first()[0]
        or 0
    )
    return int(
        (total_cost / get_shuffle_partitions(sizes.sparkSession) / _TILES_PER_PARTITION)
        ** 0.5
    )


def partition(
    members: DataFrame,
    radius: float,
    materialise: Materialiser,
    leaf_members: int = MAX_LEAF_MEMBERS,
    block_load: int = MAX_BLOCK_LOAD,
) -> DataFrame:
    """Split regions level by level, then divide the leaf regions into tiles of bounded load.

    Skewed regions are divided more finely than memory requires, to spread their work across all tasks.
    """
    tiles = []
    sizes = materialise(_compute_group_sizes(members, "region"))
    block_load = min(
        block_load, max(_balanced_block_load(sizes), leaf_members * _LOAD_PER_MEMBER)
    )
    for depth in count():
        sizes = sizes.filter(F.col("members") > 1)
        large_regions = sizes.filter(F.col("members") > leaf_members)
        if large_regions.isEmpty():
            return union_all(
                [*tiles, _assign_tiles(members, sizes, block_load, materialise)]
            )
        pivots = materialise(
            _sample_pivots(members.join(large_regions, "region", "left_semi"), depth)
        )
        child_sizes = materialise(
            _compute_group_sizes(
                voronoi_split(members, pivots, radius, depth), "parent", "region"
            )
        )
        split_costs = child_sizes.groupBy(F.col("parent").alias("region")).agg(
            F.sum(F.pow("members", 2)).alias("pairs")
        )
        split_regions = large_regions.join(split_costs, "region").filter(
            F.col("pairs") <= _MAX_SPLIT_COST_RATIO * F.pow("members", 2)
        )
        split_regions = materialise(split_regions.select("region"))
        tiles.append(
            _assign_tiles(
                members,
                sizes.join(split_regions, "region", "left_anti"),
                block_load,
                materialise,
            )
        )
        if split_regions.isEmpty():
            return union_all(tiles)
        members = materialise(
            voronoi_split(members, pivots.join(split_regions, "region"), radius, depth)
        )
        sizes = materialise(
            child_sizes.join(split_regions.toDF("parent"), "parent").drop("parent")
        )


def _pairwise_intersection_sizes(lists: pa.ChunkedArray) -> np.ndarray:
    """Compute the intersection size of each pair of different lists by multiplying slices of their incidence matrix."""
    lists = lists.combine_chunks()
    values = lists.flatten().to_numpy()
    parent_indices = pc.list_parent_indices(lists).to_numpy()
    order = np.argsort(values)
    value_counts = np.diff(find_run_starts(values[order]), append=len(values))
    rows = parent_indices[order[np.repeat(value_counts > 1, value_counts)]]
    value_counts = value_counts[value_counts > 1]
    columns = np.repeat(np.arange(len(value_counts)), value_counts)

    overlaps = np.zeros((len(lists), len(lists)), np.int32)
    width = max(_MAX_MATRIX_CELLS // len(lists), 1)
    for start in range(0, len(value_counts), width):
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros(
            (len(lists), min(width, len(value_counts) - start)), np.float32
        )
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest row index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels


def find_similarity_links(
    members: DataFrame,
    threshold_percent: int,
    materialise: Materialiser,
    leaf_members: int = MAX_LEAF_MEMBERS,
    block_load: int = MAX_BLOCK_LOAD,
) -> DataFrame:
    """Link members of the same region whose Jaccard similarity is at least ``threshold_percent``.

    Each member has a string ``region``, a non-negative ``node``, a ``weight``, distinct ``elements``
    (at least one) and distinct ``marks``. Pairs are aggregated locally: each tile or clique returns one
    row per linked ``node``, with the ``root`` of its local connected component and the total weight of
    its local neighbours as ``partners``.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        order = np.argsort(nodes)
        tile, nodes = tile.take(order), nodes[order]
        scaled_sizes = threshold_percent * pc.list_value_length(
            tile["elements"]
        ).to_numpy().astype(np.int64)
        adjacency = (
            np.int64(100 + threshold_percent)
            * _pairwise_intersection_sizes(tile["elements"])
            - scaled_sizes
            >= scaled_sizes[:, None]
        )
        adjacency &= _pairwise_intersection_sizes(tile["marks"]) == 0
        np.fill_diagonal(adjacency, False)
        roots = nodes[_label_components(adjacency)]
        partner_weights = adjacency @ tile["weight"].to_numpy()
        return pa.table(
            {"node": nodes, "root": roots, "partners": partner_weights}
        ).filter(adjacency.any(axis=1))

    radius, links = 1 - threshold_percent / 100, []
    oversized_regions = materialise(
        _compute_group_sizes(members, "region").filter(F.col("load") > block_load)
    )
    if not oversized_regions.isEmpty():
        links.append(
            materialise(
                _find_cliques(
                    members.join(oversized_regions, "region", "left_semi"),
                    radius,
                    materialise,
                )
            )
        )
        marks = _append_mark_if(F.isnotnull("root"), F.col("root") + _FIRST_CLIQUE)
        members = materialise(
            members.join(links[0], "node", "left").select(
                "region", marks, *_MEMBER_COLUMNS
            )
        )
    tiles = partition(members, radius, materialise, leaf_members, block_load)
    return union_all(
        [
            *links,
            tiles.groupBy("tile").applyInArrow(
                link_tile, "node long, root long, partners long"
            ),
        ]
    )
