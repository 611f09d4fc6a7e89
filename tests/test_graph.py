"""Tests for connected components and root finding against results computed in plain Python."""

import random

from lendmill.operators.graph import connected_components, find_roots
from tests.comparison import assert_same_rows
from tests.data import frame


def test_connected_components_of_long_path_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(f"path{n}", f"path{n + 1}") for n in range(150)] + [
        ("hub", f"spoke{n}") for n in range(100)
    ]
    edges += [(f"n{rng.randrange(120)}", f"n{rng.randrange(120)}") for _ in range(70)]
    edges += [("alone", "alone"), *edges[:10]]

    expected: set[frozenset] = set()
    for endpoints in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = {component for component in expected if component & endpoints}
        expected = expected - overlapping | {frozenset(endpoints.union(*overlapping))}

    actual = connected_components(
        frame(spark, "node string, neighbour string", edges)
    ).collect()
    labels = {row.component for row in actual}
    assert {
        frozenset(row.node for row in actual if row.component == label)
        for label in labels
    } == expected
    assert len(actual) == sum(map(len, expected))


def test_find_roots_handles_chains_trees_and_cycles(spark):
    chain = {f"c{n + 1}": f"c{n}" for n in range(37)}
    leaves = {f"f{n}": "c5" for n in range(30)}
    cycles = {
        "self": "self",
        "a": "b",
        "b": "c",
        "c": "a",
        "tail": "a",
        "longer tail": "tail",
    }
    roots_df = find_roots(
        frame(spark, "node string, parent string", (chain | leaves | cycles).items())
    )
    expected = [
        *((node, "c0", int(node[1:])) for node in chain),
        *((node, "c0", 6) for node in leaves),
        *((node, None, None) for node in cycles),
    ]
    assert_same_rows(roots_df, expected)
