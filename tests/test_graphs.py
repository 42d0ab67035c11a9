"""Test connected components, root finding and PageRank against plain Python references."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, lit

from eventfold.analytics.queries import screen_rank
from eventfold.functions.frames import literal_rows
from eventfold.operators import graphs, salts
from eventfold.operators.graphs import connected_components, find_roots
from eventfold.operators.page_rank import DAMPING, page_rank
from eventfold.twins import get_reference_sql
from tests.helpers import run_sql


def solve_page_rank(weights):
    """Solve PageRank as a linear system, given {(source, target or None): weight}."""
    nodes = sorted({source for source, _ in weights})
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        if target is not None:
            transitions[nodes.index(source), nodes.index(target)] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - DAMPING) / len(nodes))
    scores = np.linalg.solve(np.eye(len(nodes)) - DAMPING * transitions.T, teleport)
    return dict(zip(nodes, scores, strict=True))


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = range(400)
    star = range(400, 600)
    cycle = range(600, 605)
    edges = [(n, n + 1) for n in chain[:-1]] + [(star[-1], n) for n in star]
    edges += [(cycle[n - 1], cycle[n]) for n in range(5)] * 2 + [
        (900, 900),
        (901, None),
    ]
    components_df = connected_components(literal_rows(spark, edges, "a INT, b INT"))
    components = defaultdict(set)
    for node, component in components_df.collect():
        components[component].add(node)
    assert sorted(components.values(), key=min) == [set(chain), set(star), set(cycle)]


def test_large_star_converges_in_two_iterations_with_salted_joins(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(salts, "MIN_PIECE_ROWS", 500)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_renamed, joins = graphs._renamed, []

    def record_join(df, column, components_df, key_salts):
        joins.append((column, key_salts.are_needed))
        return original_renamed(df, column, components_df, key_salts)

    monkeypatch.setattr(graphs, "_renamed", record_join)
    star_df = spark.range(1, 20_000).select(
        lit(0).cast("long").alias("a"), col("id").alias("b")
    )
    components_df = connected_components(
        star_df.union(literal_rows(spark, [(-1, -2)], star_df.schema))
    )
    assert sorted(
        n for _, n in components_df.groupBy("component").count().collect()
    ) == [2, 20_000]
    assert joins == [
        ("a", True),
        ("b", True),
        ("a", False),
        ("b", False),
        ("leader", True),
    ]


def test_connected_components_matches_set_union_reference_on_random_graph(spark):
    rng, expected = random.Random(5), {}
    edges = [tuple(map(str, rng.sample(range(900), 2))) for _ in range(500)]
    for a, b in edges:
        merged = frozenset([*expected.get(a, [a]), *expected.get(b, [b])])
        expected |= dict.fromkeys(merged, merged)
    components_df = connected_components(
        literal_rows(spark, edges, "a STRING, b STRING")
    )
    actual = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, set(expected.values()))
    )


def test_find_roots_handles_any_depth_and_returns_null_for_cycles(spark):
    rng = random.Random(3)
    parents = {n: n - 1 for n in range(1, 70)} | {100: 101, 101: 102, 102: 100}
    parents |= {n: rng.choice([*parents, 999]) for n in range(200, 260)}

    def trace_to_root(node):
        for depth in range(1, len(parents) + 1):
            node = parents[node]
            if node not in parents:
                return node, depth
        return None, None

    rows = find_roots(
        literal_rows(spark, list(parents.items()), "node INT, parent INT")
    ).collect()
    assert {row.node: (row.root, row.depth) for row in rows} == {
        n: trace_to_root(n) for n in parents
    }


def test_page_rank_handles_dangling_nodes_and_salted_hub(spark, monkeypatch):
    monkeypatch.setattr(salts, "MIN_PIECE_ROWS", 5)
    app_graphs = {
        None: {
            ("a", "b"): 3,
            ("a", "c"): 1,
            **{(node, None): 1 for node in "bcdefghijklmnop"},
        },
        "small": {("a", "b"): 1, ("b", None): 2},
    }
    edges = [
        (app, *edge, n)
        for app, graph in app_graphs.items()
        for edge, n in graph.items()
    ]
    edges_df = literal_rows(
        spark, edges, "app STRING, source STRING, target STRING, weight BIGINT"
    )
    ranks = page_rank(edges_df, "app").collect()
    scores = {(row.app, row.node): row.score for row in ranks}
    expected = {
        (app, n): s
        for app in app_graphs
        for n, s in solve_page_rank(app_graphs[app]).items()
    }
    assert scores == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("folder", ["awkward", "sf0.01"])
def test_screen_rank_matches_exact_page_rank_per_app(spark, folders, folder):
    app_graphs = defaultdict(Counter)
    for step in run_sql(
        folders[folder], get_reference_sql(screen_rank, "_exact")
    ).to_pylist():
        app_graphs[step["id"]][step["screen"], step["next_screen"]] += 1
    expected = {
        (app, n): s
        for app, graph in app_graphs.items()
        for n, s in solve_page_rank(graph).items()
    }
    rows = screen_rank(spark, folders[folder]).collect()
    assert {(row.id, row.screen): row.score for row in rows} == pytest.approx(
        expected, abs=1e-10
    )
    for row in rows:
        transitions = [
            (a, b, n) for (a, b), n in app_graphs[row.id].items() if b is not None
        ]
        assert row.moves_out == sum(n for a, _, n in transitions if a == row.screen)
        assert row.moves_in == sum(n for _, b, n in transitions if b == row.screen)
