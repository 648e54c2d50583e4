"""Traversal of parent-child hierarchies of arbitrary depth.

A hierarchy is a set of child-to-parent edges. It need not be a tree: a node may have multiple parents, a
parent may be missing, and edges may form cycles. Each traversal self-joins its intermediate result, so the
depth covered multiplies with each iteration; only the marked-ancestor search pauses at nodes with multiple
parents. No tree is ever collected on one machine, and each iteration ends in a reliable checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension, union_all
from martwright.operators.skew import tune_shuffle_partitions
from martwright.sources.scratch import materialize, materialize_measured

SEPARATOR = "/"

# Each path-building iteration multiplies the depth covered by this factor, using _STRIDE - 1 joins.
_STRIDE = 6

# Paths are built bottom-up, so they also grow where no root is reachable: around long cycles, or combinatorially
# through multi-parent nodes. At these limits, extension is deferred until paths that reach no root are pruned.
_MAX_UNPRUNED_LENGTH = 36
_MAX_UNPRUNED_PATHS_PER_NODE = 16

_MAX_BROADCAST_BRANCHES = 1_000_000


def build_root_paths(nodes: DataFrame) -> DataFrame:
    """Return one row per acyclic path from a root to a node.

    ``nodes`` has the columns ``node``, ``parent`` (null for a root) and ``label``. The result describes the
    last node of each path and adds its ``root``, its ``depth`` (1 for a root) and ``labels``, the array of
    labels from the root down. Nodes that are unreachable from any root are omitted.
    """
    # ``above`` is the next node to prepend to an incomplete path, or null once the path starts at a root.
    distinct_nodes = nodes.select("node", "parent", "label").distinct()
    paths, incomplete_count = materialize_measured(
        distinct_nodes.selectExpr(
            "node", "parent AS above", "array(node) AS ids", "array(label) AS labels"
        ),
        F.count("above"),
    )
    paths, max_branching = _add_parent_counts(paths)
    complete = paths.filter("above IS NULL")
    max_length = 1
    is_pruned = False
    edge_count = incomplete_count

    while incomplete_count:
        frontier = paths.filter("above IS NOT NULL")
        if not is_pruned and max_length >= _MAX_UNPRUNED_LENGTH:
            # Paths that survive pruning may branch without limit, so reset ``ways``.
            frontier = _filter_completable_paths(frontier, complete).withColumn(
                "ways", F.lit(1)
            )
            complete = complete.withColumn("ways", F.lit(1))
            max_branching = 1
            is_pruned = True
        prefixes = complete.unionByName(frontier).filter(
            f"ways <= {_MAX_UNPRUNED_PATHS_PER_NODE}"
        )
        prefixes = prefixes.toDF(*(f"upper_{name}" for name in prefixes.columns))
        for _ in range(_STRIDE - 1):
            frontier = _extend_paths(frontier, prefixes, max_branching)
        with tune_shuffle_partitions(nodes.sparkSession, edge_count, hash_joins=True):
            paths, (incomplete_count, branching) = materialize_measured(
                frontier, F.struct(F.count("above"), F.max("ways"))
            )
        complete = complete.unionByName(paths.filter("above IS NULL"))
        max_length = max_length * _STRIDE
        max_branching = max(max_branching, branching or 1)

    return complete.selectExpr(
        "node",
        "try_element_at(ids, -2) AS parent",
        "element_at(labels, -1) AS label",
        "ids[0] AS root",
        "size(ids) AS depth",
        "labels",
    )


def _add_parent_counts(paths: DataFrame) -> tuple[DataFrame, int]:
    """Return the single-node paths with each node's parent count as ``ways``, and the maximum count."""
    counts = paths.groupBy("node").agg(F.count("*").alias("ways")).filter("ways > 1")
    branch_nodes, (branch_count, max_branching) = materialize_measured(
        counts, F.struct(F.count("*"), F.max("ways"))
    )
    with_counts = join_dimension(
        paths,
        (
            F.broadcast(branch_nodes)
            if branch_count <= _MAX_BROADCAST_BRANCHES
            else branch_nodes
        ),
        "node",
    )
    return with_counts.fillna({"ways": 1}), max_branching or 1


def _extend_paths(
    paths: DataFrame, prefixes: DataFrame, max_branching: int
) -> DataFrame:
    """Prepend every matching prefix to each incomplete path, dropping paths that cannot be extended.

    A path's ``ways`` is multiplied at each branch, so its maximum over a node's paths bounds their number. If
    multiplying it by ``max_branching`` would exceed the limit, the path only takes non-branching prefixes and
    is otherwise deferred.
    """
    is_deferred = f"ways > {_MAX_UNPRUNED_PATHS_PER_NODE // max_branching}"
    # Complete paths pass through with their own node as the join key, to avoid skew on null.
    join_condition = f"""
        coalesce(above, node) = upper_node AND above IS NOT NULL
        AND (upper_ways = 1 OR NOT {is_deferred}) AND NOT arrays_overlap(ids, upper_ids)
    """
    return (
        paths.join(prefixes, F.expr(join_condition), "left")
        .filter(f"above IS NULL OR upper_node IS NOT NULL OR {is_deferred}")
        .selectExpr(
            "node",
            "if(upper_node IS NULL, above, upper_above) AS above",
            "coalesce(concat(upper_ids, ids), ids) AS ids",
            "coalesce(concat(upper_labels, labels), labels) AS labels",
            "ways * coalesce(upper_ways, 1) AS ways",
        )
    )


def _filter_completable_paths(incomplete: DataFrame, complete: DataFrame) -> DataFrame:
    """Keep the incomplete paths that can reach a root through other paths."""
    reachable = find_nearest_marked_ancestors(
        incomplete.selectExpr("node", "above AS parent"), complete.select("node")
    )
    return incomplete.join(reachable.selectExpr("node AS above"), "above", "left_semi")


def find_nearest_marked_ancestors(edges: DataFrame, marked: DataFrame) -> DataFrame:
    """Find each node's nearest marked ancestor, which may be the node itself. Nodes without one are omitted.

    ``edges`` has ``node`` and ``parent``; ``marked`` has ``node`` and optionally ``priority``. The result
    has ``node``, ``source`` (the marked node), its ``priority`` and the ``distance``. Each upward path ends at
    its first marked node. Candidates are ranked by lowest priority, then shortest distance, then
    smallest ID.

    The state holds one row per edge, however many paths merge or branch. Pointer jumping skips single-parent
    nodes and stops at multi-parent nodes, each of which can add one iteration.
    """
    priority = "priority" if "priority" in marked.columns else "0 AS priority"
    # An edge reaches node ``via`` in ``length`` hops. Once ``via`` is null, it is resolved and ``best`` is final.
    resolved = marked.selectExpr(
        "node", f"struct({priority}, 0L AS distance, node AS source) AS best"
    ).distinct()
    unresolved_edges = (
        join_dimension(edges.filter("parent <> node"), resolved, "node", "left_anti")
        .selectExpr("node", "parent AS via", "1L AS length")
        .distinct()
    )
    current = materialize(
        resolved.unionByName(unresolved_edges, allowMissingColumns=True)
    )
    should_continue = True

    # Each iteration checkpoints only previously unresolved edges. Those it resolves are read from there afterwards.
    resolved_batches = []
    while should_continue:
        advanced = _advance_edges(
            current.filter("via IS NOT NULL"), union_all([current, *resolved_batches])
        )
        resolved_batches.append(current.filter("via IS NULL"))
        current, should_continue = materialize_measured(
            advanced, F.bool_or("improved") & (F.count("via") > 0)
        )
        current = current.drop("improved")

    best_matches = (
        union_all([current, *resolved_batches])
        .filter("best IS NOT NULL")
        .groupBy("node")
        .agg(F.min("best").alias("best"))
    )
    return best_matches.selectExpr(
        "node", "best.priority", "CAST(best.distance AS int) AS distance", "best.source"
    )


def _advance_edges(unresolved_edges: DataFrame, state: DataFrame) -> DataFrame:
    """Relax each unresolved edge with its target node's best match, and advance it past that node if possible."""
    targets = state.groupBy(F.col("node").alias("upper")).agg(
        F.min("best").alias("find"),
        F.first(F.struct("via", "length")).alias("onward"),
        (F.count("*") > 1).alias("forks"),
    )
    candidate = F.col("find").withField(
        "distance", F.col("find.distance") + F.col("length")
    )
    best = F.least("best", candidate)
    # In a cycle the length keeps doubling while other edges keep the traversal running, so cap it.
    extended_length = F.least(F.col("length") + F.col("onward.length"), F.lit(1 << 40))
    return join_dimension(
        unresolved_edges, targets.withColumnRenamed("upper", "via"), "via"
    ).select(
        "node",
        best.alias("best"),
        F.when(F.col("forks"), F.col("via"))
        .otherwise(F.col("onward.via"))
        .alias("via"),
        F.when(F.col("forks"), F.col("length"))
        .otherwise(extended_length)
        .alias("length"),
        (~best.eqNullSafe(F.col("best"))).alias("improved"),
    )


def build_ancestor_closure(edges: DataFrame) -> DataFrame:
    """Build the transitive closure: each ``ancestor`` and ``descendant`` pair with its shortest ``distance`` in edges.

    ``edges`` has ``node`` and ``parent``. Each node is its own ancestor at distance 0, parents that do not
    appear as nodes are excluded, and the nodes of a cycle are each other's ancestors.
    """
    edges = materialize(edges.select("node", "parent").distinct())
    self_pairs = edges.selectExpr(
        "node AS ancestor", "node AS descendant", "0 AS distance"
    ).distinct()
    pairs = (
        edges.filter("parent <> node")
        .selectExpr("parent AS ancestor", "node AS descendant", "1 AS distance")
        .join(edges.selectExpr("node AS ancestor"), "ancestor", "left_semi")
    )
    max_distance = 1

    while True:
        pairs, frontier_count = materialize_measured(
            pairs, F.count_if(F.col("distance") == max_distance)
        )
        if not frontier_count:
            return self_pairs.unionByName(pairs)
        extended = (
            pairs.filter(F.col("distance") == max_distance)
            .selectExpr("descendant", "ancestor AS via")
            .join(pairs.withColumnRenamed("descendant", "via"), "via")
            .filter("ancestor <> descendant")
            .select(
                "ancestor",
                "descendant",
                (F.col("distance") + max_distance).alias("distance"),
            )
        )
        pairs = (
            pairs.unionByName(extended)
            .groupBy("ancestor", "descendant")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2


def label_path(labels: Column | str) -> Column:
    """Join labels into a path string, prefixing each with the separator. Null labels are treated as empty."""
    return F.concat(F.lit(SEPARATOR), F.array_join(labels, SEPARATOR, ""))


def split_path(path: Column | str) -> Column:
    """Split a path on every separator, even inside labels. The first element is the empty string before the root."""
    return F.split(path, SEPARATOR)


def level_columns(levels: Column | str, num_levels: int) -> list[Column]:
    """Return an array's leading elements as columns ``level1``, ``level2`` and so on, padded with nulls."""
    return [
        F.get(levels, index).alias(f"level{index + 1}") for index in range(num_levels)
    ]
