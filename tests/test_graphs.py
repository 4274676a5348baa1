"""Tests comparing the graph algorithms with breadth-first search on random graphs."""

import random

import pytest

from deskhours.operators import graphs
from tests.support import collect_as_dict, make_df


def shortest_distances(start, get_neighbours):
    """Return the shortest distance, in hops, to every node reachable from ``start``."""
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in get_neighbours(node):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((499, leaf) for leaf in range(300, 499))]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(220)]
    adjacency = {}
    for src, dst in edges:
        adjacency.setdefault(src, set()).add(dst)
        adjacency.setdefault(dst, set()).add(src)
    roots = {node: min(shortest_distances(node, adjacency.get)) for node in adjacency}

    actual = graphs.connected_components(
        make_df(spark, edges, "one long, two long").repartition(7)
    )

    assert collect_as_dict(actual) == {
        node: root for node, root in roots.items() if root != node
    }


def test_nearest_sources_prefers_fewest_hops_then_lowest_source_id(spark):
    rng = random.Random(5)
    memberships = {(rng.randrange(90), rng.randrange(60)) for _ in range(150)}
    sources = [4, 17, 60, 999]

    def get_neighbours(node):
        places = {place for member, place in memberships if member == node}
        return {member for member, place in memberships if place in places}

    expected = {}
    for source in sources:
        for node, hops in shortest_distances(source, get_neighbours).items():
            expected[node] = min(expected.get(node, (hops, source)), (hops, source))

    actual = graphs.nearest_sources(
        make_df(spark, memberships, "node long, place long"),
        make_df(spark, [(source,) for source in sources], "node long"),
    )

    assert {node: (hops, source) for node, hops, source in actual.collect()} == expected


@pytest.mark.parametrize(
    "parents",
    [
        pytest.param([None] * 3, id="no managers"),
        pytest.param([None, *range(69)], id="chain"),
        pytest.param([*range(1, 37), 0, *range(36, 50)], id="long cycle with a tail"),
        pytest.param([1, 2, 3, 0, 4, 4], id="cycle of four and a loop"),
        pytest.param(
            random.Random(2).choices([*range(150), *[None] * 4], k=150), id="random"
        ),
    ],
)
def test_descendant_totals(spark, parents):
    def get_parents(node):
        return [] if parents[node] is None else [parents[node]]

    ancestor_distances = [
        shortest_distances(node, get_parents) for node in range(len(parents))
    ]
    expected = {
        node: (
            (
                max(distances.values())
                if any(parents[ancestor] is None for ancestor in distances)
                else None
            ),
            sum(
                n + 1
                for n in range(len(parents))
                if n != node and node in ancestor_distances[n]
            ),
        )
        for node, distances in enumerate(ancestor_distances)
    }
    nodes = [(node, parent, node + 1) for node, parent in enumerate(parents)]

    actual = graphs.descendant_totals(
        make_df(spark, nodes, "node long, parent long, amount long"), ["amount"]
    )

    assert {node: (depth, total) for node, depth, total in actual.collect()} == expected
