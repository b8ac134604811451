"""Graph algorithms against searches in plain Python."""

import random
from collections import Counter
from unittest import mock

import pytest

from repocensus.operators import batch_search, fan_out, graph
from repocensus.workspace import materialize
from tests.helpers import LARGE_DATA_CONF, SKEWED_DATA_CONF, assert_same_rows, settings


def make_edges_df(spark, pairs):
    return materialize(
        spark.createDataFrame(pairs, "source int, target int").coalesce(1)
    )


def shortest_path_lengths(start, pairs):
    depths, frontier = {start: 0}, {start}
    while frontier := {target for source, target in pairs if source in frontier} - set(
        depths
    ):
        depths |= dict.fromkeys(frontier, max(depths.values()) + 1)
    return depths


@pytest.fixture(scope="module")
def pairs():
    chance = random.Random(11)
    tangle = [(chance.randrange(40), chance.randrange(40)) for _ in range(55)]
    return [
        *tangle,
        *tangle[:5],
        (3, 3),
        (50, 51),
        (51, 50),
        (51, 52),
        (52, 53),
        (53, 52),
        (53, 1),
    ]


@pytest.mark.parametrize(
    "session", [{}, LARGE_DATA_CONF], ids=["few edges", "many edges"]
)
def test_distances_are_written_once_each(spark, pairs, session):
    origins = spark.range(60).selectExpr("int(id) as origin", "int(id) as node")
    expected = [
        (start, *reached)
        for start in range(60)
        for reached in shortest_path_lengths(start, pairs).items()
    ]
    assert max(depth for _, _, depth in expected) > max(8, graph.HOPS_PER_PASS)
    with settings(spark, session):
        found = graph.compute_shortest_distances(origins, make_edges_df(spark, pairs))
    assert_same_rows(found, expected)
    assert spark.read.parquet(*found.inputFiles()).count() == len(expected)


def test_origins_beyond_one_word_of_bits_reach_their_nodes(spark, pairs):
    origins = spark.range(150).selectExpr("int(id) as origin", "int(id % 60) as node")
    found = graph.find_reachable_nodes(origins, make_edges_df(spark, pairs)).selectExpr(
        "explode(origins)", "node"
    )
    assert_same_rows(
        found,
        [
            (origin, node)
            for origin in range(150)
            for node in shortest_path_lengths(origin % 60, pairs)
        ],
    )


@pytest.fixture(scope="module")
def handed_out(spark, pairs):
    """A fan-out over several batches, with one sliced repository, and the least depth of each row it should have."""
    chance = random.Random(7)
    sizes = {"large": 80, None: 3} | {f"small-{number}": 4 for number in range(30)}
    uses = [
        (repo, chance.choice("abcd"), chance.randrange(60))
        for repo, size in sizes.items()
        for _ in range(size)
    ]
    held = [
        (chance.randrange(60), chance.choice([None, *range(15)])) for _ in range(40)
    ]
    least = {}
    for repo, tool, start in uses:
        depths = shortest_path_lengths(start, pairs)
        for depth, member in (
            (depths[node], member) for node, member in held if node in depths
        ):
            least[repo, tool, member] = min(
                depth, least.get((repo, tool, member), depth)
            )
    direct = materialize(
        spark.createDataFrame(uses, "repo string, tool string, release int")
    )
    lists = materialize(
        fan_out.collect_as_lists(
            spark.createDataFrame(held, "release int, member int"), "release"
        )
    )
    with mock.patch.multiple(fan_out, ROWS_PER_SLICE=30, ROWS_PER_BATCH=30):
        found = fan_out.fan_out(
            direct, lists, "release", "member", make_edges_df(spark, pairs)
        )
    assert len(found.whole_batches) > 1 and len(found.sliced_batches) > 1
    with mock.patch.multiple(batch_search, CELLS_AT_ONCE=300, ROWS_AT_ONCE=5):
        yield found, least


def test_batches_of_repositories_find_each_member_once_at_its_least_depth(handed_out):
    found, least = handed_out
    assert_same_rows(
        found.rows("tool", "member", "depth").drop("slice"),
        [(*row, least[row]) for row in least],
    )
    assert_same_rows(
        found.rows("member").drop("slice"),
        {(repo, member) for repo, _, member in least},
    )


def test_sharers_are_counted_over_the_whole_repository(handed_out):
    found, least = handed_out
    sharers = Counter((repo, member) for repo, _, member in least)
    expected = [
        (repo, tool, member, sharers[repo, member], depth)
        for (repo, tool, member), depth in least.items()
    ]
    assert_same_rows(
        found.rows("tool", "member", "sharers", "depth").drop("slice"), expected
    )


def test_no_task_gets_the_whole_of_a_hub(spark):
    edges = spark.range(1, 240_001, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, -id) as source", "id as target"
    )
    start = spark.range(-50, 1).selectExpr("id as node", "-1 as value")
    with settings(spark, SKEWED_DATA_CONF):
        reached = graph.propagate(start, edges, sent="spark_partition_id()").filter(
            "node > 0 and node % 3 = 0"
        )
    per_task = [count for _, count in reached.groupBy("value").count().collect()]
    assert sum(per_task) == 80_000 and max(per_task) <= 20_000


def test_cycle_groups(spark, pairs):
    reach = {node: shortest_path_lengths(node, pairs) for node in range(60)}
    groups = {
        node: [other for other in reach[node] if node in reach[other]] for node in reach
    }
    expected = [
        (node, min(group))
        for node, group in groups.items()
        if len(group) > 1 or (node, node) in pairs
    ]
    assert_same_rows(graph.find_cycle_groups(make_edges_df(spark, pairs)), expected)


def test_long_chains_are_connected_in_few_passes(spark, monkeypatch):
    passes = mock.Mock(wraps=graph.materialize_observed)
    monkeypatch.setattr(graph, "materialize_observed", passes)
    chains = [random.Random(4).sample(range(500), 500), list(range(500, 1_000))]
    links = [link for chain in chains for link in zip(chain, chain[1:])]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(
        graph.find_connected_components(make_edges_df(spark, links)), expected
    )
    assert passes.call_count <= 12
