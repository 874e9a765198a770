"""Connected components against known chains, stars and loops."""

from __future__ import annotations

from orderlake.operators import graph
from orderlake.operators.graph import connected_components


def test_long_chain_star_and_loops(spark):
    chain = [(i, i + 1) for i in range(0, 600)]
    star = [(1000, i) for i in range(1001, 1400)]
    loops = [(2000, 2000), (None, 5), (2001, 2002), (2002, 2001)]
    edges = spark.createDataFrame(chain[::-1] + star + loops, "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    expected = {i: 0 for i in range(601)} | {i: 1000 for i in range(1000, 1400)} | {2001: 2001, 2002: 2001}
    assert found == expected


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_keys_are_linked_by_number(spark, monkeypatch):
    """Keys that share an id, also through other keys, are one entity; the graph holds numbers instead of long keys."""
    seen = []
    monkeypatch.setattr(graph, "connected_components", lambda edges: seen.append(edges.dtypes) or connected_components(edges))
    lines = [("d", "1"), ("c", "1"), ("c", "2"), ("b", "2"), ("b", "2"), ("e", None), ("a", None), ("f", "3")]
    found = graph.customer_identity_resolution(spark.createDataFrame(lines, "customer_key string, customer_id_raw string"))
    assert {tuple(r) for r in found.collect()} == {("b", "b", 3), ("c", "b", 3), ("d", "b", 3), ("a", "a", 1), ("e", "e", 1), ("f", "f", 1)}
    assert found.count() == 6 and {kind for _, kind in seen[0]} == {"bigint"}
