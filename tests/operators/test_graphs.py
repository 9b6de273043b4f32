from random import Random

import pytest

from ingot.operators import waves as waves_module
from ingot.operators.links import follow_links
from ingot.operators.waves import assign_dependency_waves
from ingot.session import checkpoint
from tests.brute_force.workbook import layered
from tests.support import assert_same_rows, collect_rows


def assert_waves(spark, dependencies, **options):
    nodes_df = spark.createDataFrame([(node,) for node in dependencies], "node int")
    edges = [
        (node, upstream) for node in dependencies for upstream in dependencies[node]
    ]
    edges_df = spark.createDataFrame(edges, "node int, needs int")
    expected = dict.fromkeys(dependencies) | layered(dependencies)
    assert_same_rows(
        assign_dependency_waves(nodes_df, edges_df, **options), expected.items()
    )


@pytest.mark.parametrize("reach", [1, 2])
def test_long_chain_converges_in_few_iterations(spark, monkeypatch, reach):
    checkpoint_calls = []

    def checkpoint_spy(df):
        checkpoint_calls.append(df)
        return checkpoint(df)

    monkeypatch.setattr(waves_module, "checkpoint", checkpoint_spy)
    assert_waves(
        spark, {node: set(range(max(node - reach, 0), node)) for node in range(250)}
    )
    assert len(checkpoint_calls) == 7


def test_waves_with_hubs_and_cycles_match_brute_force(spark):
    rng = Random(3)
    dependencies = {
        node: set(rng.sample(range(node), min(node, node % 3))) for node in range(40)
    }
    dependencies |= {
        40: set(range(40)),
        41: {40, 0},
        42: {42},
        43: {44, 41},
        44: {43},
        45: {44, 1},
    }
    assert_waves(spark, dependencies, small_pass=0)


def test_empty_graph_has_no_waves(spark):
    assert_waves(spark, {})


@pytest.mark.parametrize("small_chain", [100, 5])
def test_traversal_stops_at_dangling_links_cycles_and_max_hops(spark, small_chain):
    chains = {
        "lone": {0: None},
        "dead": {0: 1, 1: 9, 2: 0},
        "cycle": {0: 3, 3: 2, 2: 1, 1: 4, 4: 2, 5: 0},
        "long": {node: node + 1 for node in range(20)},
        "self": dict.fromkeys(range(8), 0),
    }
    rows = [
        (name, src, dst, src)
        for name, chain in chains.items()
        for src, dst in chain.items()
    ]
    links_df = spark.createDataFrame(rows, "chain string, node int, next int, rank int")
    paths_df = follow_links(links_df, max_hops=7, small_chain=small_chain).select(
        "chain", "path.node"
    )
    assert dict(collect_rows(paths_df)) == {
        "lone": [0],
        "dead": [0, 1],
        "cycle": [0, 3, 2, 1, 4],
        "long": list(range(7)),
        "self": [0],
    }
