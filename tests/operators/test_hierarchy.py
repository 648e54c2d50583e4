"""Test hierarchy traversals against reference depth-first and breadth-first searches."""

import random
from itertools import product

import pytest

from martwright.operators import hierarchy
from martwright.operators.hierarchy import (
    build_ancestor_closure,
    find_nearest_marked_ancestors,
    build_root_paths,
)
from tests.support import make_df, sort_rows, collect_sorted

NODES_SCHEMA = "node string, parent string, label string"


def make_chain(names, first_parent):
    return [(name, parent, name) for name, parent in zip(names, [first_parent, *names])]


def random_nodes(seed):
    rng = random.Random(seed)
    ids = [f"g{seed}n{i:03}" for i in range(25)]
    parents = ids + [None] * 4 + ["missing"]
    return [
        (node, rng.choice(parents), rng.choice("ab"))
        for node in ids + rng.choices(ids, k=12)
    ]


GRAPHS = {
    "random": [node for seed in range(30) for node in random_nodes(seed)],
    "deep line": make_chain([f"n{i:03}" for i in range(80)], None),
    "stacked forks": [
        *(
            (f"{level + 1}{node}", f"{level}{parent}", "")
            for level in range(5)
            for node in "abc"
            for parent in "abc"
        ),
        *(("hub", f"spoke{i}", "") for i in range(20)),
        *make_chain(["0a", "spoke3"], None),
        ("under the hub", "hub", ""),
    ],
    "loops": [
        ("r", None, "r"),
        ("r", "b", "r"),
        ("s", "s", "s"),
        *make_chain("ab", "r"),
        *make_chain("xyz", "z"),
    ],
}
parametrize_graphs = pytest.mark.parametrize("nodes", GRAPHS.values(), ids=GRAPHS)


def compute_ancestor_distances(nodes, start, stops=()):
    distances, queue = {start: 0}, [start]
    for current in queue:
        for node, parent, _ in nodes:
            if (
                node == current
                and current not in stops
                and parent is not None
                and parent not in distances
            ):
                distances[parent] = distances[current] + 1
                queue.append(parent)
    return distances


@parametrize_graphs
def test_root_paths_match_dfs(spark, nodes):
    def traverse(path):
        ids = [node for node, _, _ in path]
        yield (*path[-1], ids[0], len(ids), [label for _, _, label in path])
        for child in set(nodes):
            if child[1] == ids[-1] and child[0] not in ids:
                yield from traverse([*path, child])

    expected = [
        row for root in set(nodes) if root[1] is None for row in traverse([root])
    ]
    assert expected
    assert collect_sorted(
        build_root_paths(make_df(spark, NODES_SCHEMA, nodes))
    ) == sort_rows(expected)


def test_root_paths_skip_dense_rootless_subgraphs(spark):
    levels = [[f"{side}{level}" for side in "lr"] for level in range(50)]
    layered_dag = [
        (node, parent, node)
        for upper, lower in zip(levels, levels[1:])
        for node in lower
        for parent in upper
    ]
    clique = [
        (f"c{node}", f"c{parent}", "") for node in range(60) for parent in range(60)
    ]
    leaves = [(f"leaf{i:05}", "h", "") for i in range(10_000)]
    expected = [*zip("abcdefgh", range(1, 9)), *((node, 9) for node, _, _ in leaves)]
    for rootless_edges in (layered_dag, clique):
        paths_df = build_root_paths(
            make_df(
                spark,
                NODES_SCHEMA,
                rootless_edges + make_chain("abcdefgh", None) + leaves,
            )
        )
        assert collect_sorted(paths_df, "node", "depth") == expected


@pytest.fixture
def pass_sizes(monkeypatch):
    """Record the number of rows materialized by each traversal pass."""
    row_counts = []
    original_materialize = hierarchy.materialize_measured

    def materialize_spy(df, measure):
        materialized_df, value = original_materialize(df, measure)
        row_counts.append(materialized_df.count())
        return materialized_df, value

    monkeypatch.setattr(hierarchy, "materialize_measured", materialize_spy)
    return row_counts


def test_rootless_layered_dag_does_not_cause_row_explosion(spark, pass_sizes):
    layered_dag = [
        (f"{level}-{node}", f"{level - 1}-{parent}", "")
        for level, node, parent in product(range(8), repeat=3)
    ]
    assert collect_sorted(
        build_root_paths(
            make_df(spark, NODES_SCHEMA, [*layered_dag, ("root", None, "")])
        ),
        "node",
    ) == [("root",)]
    assert max(pass_sizes) <= len(layered_dag) + 1


def test_resolved_edges_are_materialized_once(spark, pass_sizes):
    layered_dag = [
        (f"{side}{level + 1}", f"{parent_side}{level}", "")
        for level in range(5)
        for side in "lr"
        for parent_side in "lr"
    ]
    leaves = [(f"leaf{i}", "r0", "") for i in range(1000)]
    assert (
        find_nearest_marked_ancestors(
            make_df(spark, NODES_SCHEMA, layered_dag + leaves),
            make_df(spark, "node string", [("r0",)]),
        ).count()
        == 1011
    )
    assert sum(pass_sizes) < 1200


@parametrize_graphs
def test_ancestor_closure_matches_bfs(spark, nodes):
    ids = {node for node, _, _ in nodes}
    expected = [
        (ancestor, node, distance)
        for node in ids
        for ancestor, distance in compute_ancestor_distances(nodes, node).items()
        if ancestor in ids
    ]
    assert collect_sorted(
        build_ancestor_closure(make_df(spark, NODES_SCHEMA, nodes))
    ) == sort_rows(expected)


@parametrize_graphs
def test_nearest_marked_matches_bfs(spark, nodes):
    ids = sorted({node for node, _, _ in nodes})
    priorities = {"000": 0, "003": 1, "005": 1, "a": 0, "x": 1}
    marks = {
        "missing": 1,
        **{node: priorities[node[-3:]] for node in ids if node[-3:] in priorities},
    }
    expected = []
    for node in [*ids, "missing"]:
        distances = compute_ancestor_distances(nodes, node, stops=marks)
        candidates = [
            (marks[source], distance, source)
            for source, distance in distances.items()
            if source in marks
        ]
        expected += [(node, *min(candidates))] if candidates else []

    result_df = find_nearest_marked_ancestors(
        make_df(spark, NODES_SCHEMA, nodes),
        make_df(spark, "node string, priority int", marks.items()),
    )
    assert collect_sorted(
        result_df, "node", "priority", "distance", "source"
    ) == sort_rows(expected)


def test_nearest_marked_avoids_cross_product_of_hub_children_and_parents(spark):
    ids_df = spark.range(50_000)
    parent_edges = ids_df.selectExpr("'hub' AS node", "concat('parent', id) AS parent")
    child_edges = ids_df.selectExpr("concat('child', id)", "'hub'")
    result_df = find_nearest_marked_ancestors(
        parent_edges.union(child_edges),
        make_df(spark, "node string", [("parent7",), ("parent8",)]),
    )
    counts = result_df.filter("source = 'parent7'").groupBy("distance").count()
    assert collect_sorted(counts) == [(0, 1), (1, 1), (2, 50_000)]


def test_nearest_marked_handles_multiple_parents_at_every_level(spark):
    """This graph needs one pass per level, so the query plan and Spark's size estimate must not compound across passes."""
    edges = [
        (f"{side}{level + 1}", f"{parent_side}{level}", "")
        for level in range(30)
        for side in "lr"
        for parent_side in "lr"
    ]
    result_df = find_nearest_marked_ancestors(
        make_df(spark, NODES_SCHEMA, edges), make_df(spark, "node string", [("r0",)])
    )
    assert collect_sorted(result_df.filter("node = 'l30'"), "source", "distance") == [
        ("r0", 30)
    ]
