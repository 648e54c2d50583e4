"""An exact, size-aware Jaccard self-join of sets, based on Deng, Tao and Li, "Overlap Set Similarity Joins with
Theoretical Guarantees" (2018).

With elements ordered by ascending frequency, two linked sets share at least two prefix elements. Small sets
enumerate the two-element subsets of their prefixes and pair with small sets that share a subset. Large sets scan
the posting list of each prefix element and pair with sets that appear at least twice. The size boundary between
small and large is chosen to minimise the combined cost.

Near duplicates would generate all candidate pairs in every posting list, so the index stores groups of sets whose
prefixes end similarly (``bundle``). Each group is split into cells of bounded size, and candidate groups are
verified with one matrix product per pair of cells. Pairs of sets are never materialised as rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.components import find_connected_components
from martwright.llm.feistel import integer_divide
from martwright.operators.joins import join_dimension, salted_join
from martwright.sources.scratch import materialize_to_parquet

CELL_SETS = 512
MAX_CELL_ELEMENTS = 250_000
# Up to this many cells per group, comparing all cell pairs is cheaper than pruning them.
CELL_COUNT_THRESHOLD = 8

_SUBSET_SIZE = 2
_COLUMN_BATCH_SIZE = 4096


def min_overlap(size: Column, percent: int) -> Column:
    """Return the minimum number of elements that a set of this size shares with any linked set."""
    return integer_divide(size.cast("bigint") * percent + 99, 100)


def link_sets(sets: DataFrame, percent: int, boundary: int | None = None) -> DataFrame:
    """Summarise all links between sets whose Jaccard similarity is at least ``percent``, which must exceed 50.

    ``sets`` is a materialised table of distinct sets with ``set_id``, ``size``, ``weight`` and ``elements``, an array
    of distinct hashes. Each result row has a ``set_id``, a connected representative (``leader``) and a partial sum
    of its matches' weights (``partners``). The edges to representatives form the same components as the links, and
    each match is counted once. ``boundary`` overrides the largest size treated as small; it affects only performance.

    Counting every link is quadratic in the size of a near-duplicate cluster, with the work spread across all tasks.
    """
    members = _assign_groups(_build_prefixes(sets, percent))
    return _verify(
        _replicate_to_candidate_groups(members, percent, boundary), sets, percent
    )


def connect_sets(
    sets: DataFrame, percent: int, boundary: int | None = None
) -> DataFrame:
    """Like :func:`link_sets`, but omit ``partners`` and run in linear time on densely linked clusters.

    The first pass compares each cell with only the first cell of each candidate group, connecting most of a cluster.
    The second pass compares all candidates not yet known to be connected, so the components are complete.
    """
    prefixes = _build_prefixes(sets, percent)
    members = _assign_groups(prefixes)
    candidates = _replicate_to_candidate_groups(members, percent, boundary)
    if members.filter(F.col("bundle.cells") > CELL_COUNT_THRESHOLD).isEmpty():
        return _verify(candidates, sets, percent).drop("partners")

    first_cell_only = F.when(F.col("cell") == 0, F.col("met")).otherwise(
        F.col("met").withField("cells", F.lit(1))
    )
    initial_links = materialize_to_parquet(
        _verify(candidates.withColumn("met", first_cell_only), sets, percent).drop(
            "partners"
        )
    )
    roots = find_connected_components(initial_links).withColumnRenamed("node", "set_id")
    large_components = join_dimension(
        roots,
        roots.groupBy("root").count().filter(F.col("count") >= CELL_SETS),
        "root",
        "left_semi",
    )
    members = _assign_groups(
        prefixes.drop("root").join(large_components, "set_id", "left")
    )
    return initial_links.union(
        _verify(
            _replicate_to_candidate_groups(members, percent, boundary), sets, percent
        ).drop("partners")
    )


def choose_size_boundary(members: DataFrame, inverted_index: DataFrame) -> int:
    """Return the size up to which subset enumeration yields fewer rows than index scans, to half a power of two."""

    def size_class(size: str) -> Column:
        return F.ceil(2 * F.log2(size)).alias("size_class")

    prefix_length = F.size("prefix").cast("double")
    enumeration_costs = members.select(
        size_class("size"), (prefix_length * (prefix_length - 1) / 2).alias("rows")
    )
    scan_savings = inverted_index.select(size_class("largest"), -F.col("length"))
    cost_deltas = (
        enumeration_costs.union(scan_savings)
        .groupBy("size_class")
        .sum("rows")
        .collect()
    )
    best_boundary, min_cost, cost = 0, 0.0, 0.0
    for class_index, delta in sorted(cost_deltas):
        cost += delta
        if cost < min_cost:
            best_boundary = math.isqrt(2**class_index)
            min_cost = cost
    return best_boundary


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Build each set's ``prefix``, excluding elements unique to it. ``lead`` is the first of its most frequent elements.

    Frequencies are bucketed by powers of two so that near duplicates order their elements similarly. ``root`` is
    null until the set is known to belong to a large component.
    """
    postings = sets.select("set_id", "size", F.explode("elements").alias("element"))
    counts = postings.groupBy("element").count().filter("count > 1")
    frequency_levels = counts.select(
        "element", F.log2("count").cast("int").alias("level")
    )
    sorted_elements = F.sort_array(F.collect_list(F.struct("level", "element")))
    prefix_length = (
        F.size("shared") - min_overlap(F.col("size"), percent) + _SUBSET_SIZE
    ).cast("int")
    prefix = F.col("prefix")
    lead = F.element_at(
        prefix,
        F.array_position(prefix["level"], F.element_at(prefix, -1)["level"]).cast(
            "int"
        ),
    )
    return materialize_to_parquet(
        join_dimension(postings, frequency_levels, "element", "inner")
        .groupBy("set_id", "size")
        .agg(sorted_elements.alias("shared"))
        .filter(prefix_length >= _SUBSET_SIZE)
        .select("set_id", "size", F.slice("shared", 1, prefix_length).alias("prefix"))
        .select(
            "set_id",
            "size",
            prefix["element"].alias("prefix"),
            lead["element"].alias("lead"),
        )
        .withColumn("root", F.lit(None).cast("bigint"))
    )


def _assign_groups(prefixes: DataFrame) -> DataFrame:
    """Group sets into a ``bundle`` per lead and root, and hash-partition each group into cells of bounded size."""
    keyed = prefixes.withColumn("id", F.xxhash64("lead", "root"))
    n_cells = F.ceil(
        F.greatest(F.count("*") / CELL_SETS, F.sum("size") / MAX_CELL_ELEMENTS)
    ).cast("int")
    with_cell_counts = join_dimension(
        keyed, keyed.groupBy("id").agg(n_cells.alias("cells")), "id", "inner"
    )
    group = F.struct("id", "root", "cells")
    cell = F.pmod(F.hash("set_id"), "cells")
    return materialize_to_parquet(
        with_cell_counts.select(
            "set_id", "size", "prefix", group.alias("bundle"), cell.alias("cell")
        )
    )


def _replicate_to_candidate_groups(
    members: DataFrame, percent: int, boundary: int | None
) -> DataFrame:
    """Return one row per set and candidate group (``met``), found by small-set subsets or large-set index scans."""
    inverted_index = materialize_to_parquet(
        _build_inverted_index(members, F.col("prefix"))
    )
    if boundary is None:
        boundary = choose_size_boundary(members, inverted_index)
    group_pairs = _find_candidate_group_pairs(
        inverted_index.filter(F.col("largest") > boundary),
        inverted_index,
        percent,
        times=_SUBSET_SIZE,
    )
    if boundary:
        subset_index = materialize_to_parquet(
            _build_inverted_index(
                members.filter(F.col("size") <= boundary),
                _enumerate_subsets(F.col("prefix")),
            )
        )
        group_pairs = group_pairs.union(
            _find_candidate_group_pairs(subset_index, subset_index, percent, times=1)
        )
    symmetric_pairs = group_pairs.selectExpr(
        "stack(2, bundle, met, met, bundle) AS (bundle, met)"
    ).distinct()
    return members.select("bundle", "cell", "set_id").join(symmetric_pairs, "bundle")


def _enumerate_subsets(prefix: Column) -> Column:
    def hash_pairs_from(first: Column, index: Column) -> Column:
        return F.transform(
            F.slice(prefix, index + 2, F.size(prefix)),
            lambda second: F.xxhash64(first, second),
        )

    return F.flatten(F.transform(prefix, hash_pairs_from))


def _build_inverted_index(members: DataFrame, signatures: Column) -> DataFrame:
    """Index groups by signature, with each posting list's ``length``. Signatures found in only one set are dropped."""
    postings = (
        members.select("bundle", "size", F.explode(signatures).alias("signature"))
        .groupBy("signature", "bundle")
        .agg(
            F.count("*").alias("sets"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
    )
    lengths = postings.groupBy("signature").agg(F.count("*").alias("length"))
    return join_dimension(postings, lengths, "signature", "inner").filter(
        "length > 1 OR sets > 1"
    )


def _find_candidate_group_pairs(
    probes: DataFrame, inverted_index: DataFrame, percent: int, times: int
) -> DataFrame:
    """Find group pairs sharing at least ``times`` signatures with compatible set sizes. Skip pairs with the same root."""
    postings = inverted_index.select(
        "signature", "length", F.struct("bundle", "smallest", "largest").alias("other")
    )
    sizes_compatible = F.least("largest", "other.largest") >= min_overlap(
        F.greatest("smallest", "other.smallest"), percent
    )
    needs_comparison = F.expr(
        "(bundle != other.bundle OR sets > 1) AND (bundle.root = other.bundle.root) IS NOT TRUE"
    )
    return (
        salted_join(probes, postings, "signature", "other", "length")
        .filter(sizes_compatible & needs_comparison)
        .groupBy("bundle", F.col("other.bundle").alias("met"))
        .count()
        .filter(F.col("count") >= times)
    )


def _verify(seats: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Replicate each set for every cell of its candidate groups in ``seats``, then verify each pair of cells."""
    cell_key = F.xxhash64("bundle.id", "cell")
    other_cell_key = F.xxhash64("met.id", "met_cell")
    pair_key = [
        F.least(cell_key, other_cell_key).alias("low"),
        F.greatest(cell_key, other_cell_key).alias("high"),
    ]
    return (
        seats.join(sets, "set_id")
        .withColumn("met_cell", F.explode(F.sequence(F.lit(0), F.col("met.cells") - 1)))
        .select(*pair_key, cell_key.alias("cell"), "set_id", "weight", "elements")
        .groupBy("low", "high")
        .applyInArrow(
            lambda rows: _verify_pairs(rows, percent),
            "set_id bigint, leader bigint, partners bigint",
        )
    )


def _verify_pairs(cell_pair: pa.Table, percent: int) -> pa.Table:
    """Verify every set in the ``low`` cell against every set in the ``high`` cell, which may be the same cell."""
    cell_pair = cell_pair.sort_by("set_id")
    ids, weights, cells = (
        cell_pair[name].to_numpy() for name in ("set_id", "weight", "cell")
    )
    elements = cell_pair["elements"].combine_chunks()
    sizes = elements.value_lengths().to_numpy().astype(np.int64)
    low, high = (
        np.flatnonzero(cells == cell_pair[side][0].as_py()) for side in ("low", "high")
    )

    overlaps = _compute_intersection_sizes(
        elements.flatten().to_numpy(), sizes, low, high
    )
    adjacency = np.zeros((len(ids), len(ids)), bool)
    adjacency[np.ix_(low, high)] = 100 * overlaps >= percent * (
        sizes[low, None] + sizes[high] - overlaps
    )
    adjacency = (adjacency | adjacency.T) & ~np.eye(len(ids), dtype=bool)
    summary = pa.table(
        {
            "set_id": ids,
            "leader": ids[_find_component_roots(adjacency)],
            "partners": adjacency @ weights,
        }
    )
    return summary.filter(adjacency.any(axis=1))


def _compute_intersection_sizes(
    elements: np.ndarray, sizes: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes by multiplying membership matrices over the elements that occur more than once."""
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_run_start = np.concatenate([[True], elements[1:] != elements[:-1], [True]])
    is_repeated = ~(is_run_start[:-1] & is_run_start[1:])
    columns = np.cumsum(is_run_start[:-1][is_repeated]) - 1
    set_indices = set_indices[is_repeated]
    n_columns = columns.max(initial=-1) + 1

    overlaps = np.zeros((len(low), len(high)), np.int64)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        membership = np.zeros(
            (len(sizes), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        membership[set_indices[batch], columns[batch] - start] = 1
        overlaps += (membership[low] @ membership[high].T).astype(np.int64)
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if np.array_equal(min_roots, roots):
            return roots
        roots = min_roots[min_roots]
