"""Test generic operators against brute-force results, with keys skewed enough to be split."""

import random
import re
from collections import defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import median

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from alertloom.functions.times import MINUTE
from alertloom.operators import graphs
from alertloom.operators import timeline as running
from alertloom.operators.graphs import (
    connected_components,
    find_roots,
    page_rank,
    find_reachable_nodes,
)
from alertloom.operators.leases import grant_leases
from alertloom.operators.lookups import lookup, salted_lookup
from alertloom.operators.pairs import tiled_join
from alertloom.operators.quantiles import (
    compute_cumulative_distribution,
    midpoint_median,
    percentile,
)
from alertloom.operators.ranges import RangeMaxIndex
from alertloom.operators.sessions import sessionize
from alertloom.operators.timeline import SLICE_ROWS_SETTING, Timeline
from alertloom.sources.workspace import stage
from tests.compare import assert_same_rows, collect_rows, collect_values
from tests.sequential import reference_page_rank
from tests.sites import at

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture(params=["whole", "sliced"])
def either_way(request):
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")
    return request.param


def make_skewed_keys(rng, count):
    return [
        rng.choice(["hot"] * 6 + [None] * 2 + [f"k{rng.randrange(40)}"])
        for _ in range(count)
    ]


def test_running_aggregates(spark, either_way):
    rng = random.Random(0)
    rows = [
        (key, i // 7, i, None if 90 < i < 160 else rng.choice([None, *range(-5, 9)]))
        for i, key in enumerate(make_skewed_keys(rng, 300))
    ]
    df = spark.createDataFrame(rows, "key string, major int, minor int, value int")
    timeline = Timeline.of(df, ["key"], ["major", "minor"]).scan(
        sum=running.running_sum("value"),
        min=running.running_min("value"),
        max=running.preceding_max("value"),
        latest=running.latest("value"),
        previous=running.previous("value"),
        following=running.following("value"),
        total=running.total("value"),
    )
    assert timeline.sliced == (either_way == "sliced")

    expected = []
    for key, major, minor, value in rows:
        non_null = [
            (row[2], row[3]) for row in rows if row[0] == key and row[3] is not None
        ]
        before = [v for i, v in non_null if i < minor]
        prefix = [v for i, v in non_null if i <= minor]
        after = [v for i, v in non_null if i > minor]
        expected.append(
            {"key": key, "major": major, "minor": minor, "value": value}
            | {"sum": sum(prefix) if prefix else None, "min": min(prefix, default=None)}
            | {
                "max": max(before, default=None),
                "latest": prefix[-1] if prefix else None,
            }
            | {
                "previous": before[-1] if before else None,
                "following": after[0] if after else None,
            }
            | {"total": sum(prefix + after) if non_null else None}
        )
    assert_same_rows(timeline.rows, expected)


def test_hot_key_is_split_into_balanced_slices(spark, configure):
    configure(SLICE_ROWS_SETTING, "1000")
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS key", "id * id AS seq"
    )
    slices = Timeline.of(df, ["key"], ["seq"]).frame.groupBy("key", "_slice").count()
    assert max(collect_values(slices, "count")) < 2000
    assert collect_values(
        slices.where("_slice > 0").select("key").distinct(), "key"
    ) == [-1]


def test_first_of_ties(spark, either_way):
    rng = random.Random(0)
    keys = make_skewed_keys(rng, 300)
    rows = [(key, rng.choice([None, *range(40)]), pos) for pos, key in enumerate(keys)]
    first_positions = {(key, seq): pos for key, seq, pos in reversed(rows)}
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, seq int, pos int")
    timeline = Timeline.of(df, ["key"], ["seq"]).first_of_ties("pos")
    assert timeline.sliced == (either_way == "sliced")
    assert collect_values(timeline.rows, "pos") == sorted(first_positions.values())


@pytest.mark.parametrize("pace", [0, 1, 20, 100])
def test_grant_leases(spark, either_way, pace):
    rng = random.Random(pace)
    rows, expected, holders = [], [], {}
    for seq, key in enumerate(make_skewed_keys(rng, 900)):
        clock = seq * pace + rng.randint(-9, 9)
        expires = clock + rng.choice([-5, 10, 10, 30])
        if key not in holders or clock > holders[key][1]:
            holders[key] = (seq, expires)
        rows.append((key, seq, clock, (expires, seq)))
        expected.append((seq, holders[key][0]))
    schema = (
        "key string, seq bigint, clock bigint, claim struct<expires bigint, seq bigint>"
    )
    timeline = Timeline.of(spark.createDataFrame(rows, schema), ["key"], ["seq"])
    leases = grant_leases(timeline).selectExpr("seq", "holder.seq AS holder")
    assert collect_values(leases, "seq", "holder") == expected


def test_lookup_allows_aqe_skew_join_optimization(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(0, 40_000, 1, 8).selectExpr("IF(id % 9 = 0, id, -1) AS key", "id")
    lookup_df = df.groupBy("key").min("id").toDF("key", "first")

    def run_and_detect_skew_join(joined_df):
        result_df = joined_df.groupBy("key").sum("id", "first")
        rows = sorted(result_df.collect())
        result_df.explain()
        return rows, "skew=true" in capsys.readouterr().out

    expected, plain_join_is_split = run_and_detect_skew_join(df.join(lookup_df, "key"))
    assert not plain_join_is_split
    assert run_and_detect_skew_join(lookup(df, lookup_df, "key")) == (expected, True)
    assert (
        run_and_detect_skew_join(
            salted_lookup(df, lookup_df, "key", "inner", salt="id")
        )[0]
        == expected
    )


@few_examples
@given(
    values=st.lists(st.integers(0, 9), min_size=9, max_size=40),
    page_size=st.integers(3, 9),
)
def test_range_max_index(spark, values, page_size):
    entries = [("a", rank, value) for rank, value in enumerate(values)] + [("b", 0, 99)]
    entries = spark.createDataFrame(entries, "key string, rank bigint, value bigint")
    index = RangeMaxIndex(entries, "key", "value", len(values), page_size)
    ranks = range(len(values) + 1)
    queries = [
        (key, start, stop)
        for key in ("a", "absent")
        for start in ranks
        for stop in ranks
    ]
    df = spark.createDataFrame(queries, "key string, start bigint, stop bigint")
    df = index.highest(df, "start", "stop", "highest")
    for row in collect_rows(index.first_above(df, "start", "stop % 10", "first")):
        key_values = values if row["key"] == "a" else []
        assert row["highest"] == max(
            key_values[row["start"] : row["stop"]], default=None
        )
        ranks_above = [
            r
            for r in range(row["start"], len(key_values))
            if key_values[r] > row["stop"] % 10
        ]
        assert min(row["first"], len(key_values)) == min(
            ranks_above, default=len(key_values)
        )


def test_quantiles(spark, either_way):
    rng = random.Random(0)
    rows = [
        (key, rng.choice([None, *range(50)])) for key in make_skewed_keys(rng, 200)
    ] + [("z", None)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key] += [] if value is None else [value]
    result_df = (
        compute_cumulative_distribution(
            spark.createDataFrame(rows, "key string, n bigint"), ["key"], "n"
        )
        .groupBy("key")
        .agg(percentile(90).alias("p90"), midpoint_median().alias("median"))
    )
    expected = [
        (
            {
                "key": key,
                "p90": sorted(values)[(len(values) * 9 - 1) // 10],
                "median": median(values),
            }
            if values
            else {"key": key, "p90": None, "median": None}
        )
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


def test_session_gap_is_inclusive(spark):
    epsilon = timedelta(microseconds=1)
    times = [at(-1), at(4), at(4), at(9), at(14) + epsilon, at(19) + epsilon]
    events = spark.createDataFrame(
        [("a", t) for t in times] + [("b", at(12))], "key string, t timestamp"
    )
    sessions = collect_values(sessionize(events, ["key"], "t", 5 * MINUTE), "session")
    assert sessions == [at(-1)] * 4 + [at(12)] + [at(14) + epsilon] * 2


@pytest.mark.parametrize("first_right", [0, 45, 50])
def test_tiled_join_returns_each_pair_once(spark, first_right):
    df = spark.range(60).selectExpr("IF(id < 50, 9, id % 4) AS shelf", "id")
    join_keys = dict(collect_values(df, "id", "shelf"))
    right_df = df.where(f"id >= {first_right}")
    pairs = tiled_join(df, right_df, ["shelf"], "a.id < b.id", tile_rows=8)
    expected = [
        (a, b)
        for a, b in combinations(join_keys, 2)
        if join_keys[a] == join_keys[b] and b >= first_right
    ]
    assert (
        collect_values(pairs.selectExpr("a.id AS a", "b.id AS b"), "a", "b") == expected
    )


def test_find_roots_in_deep_forest(spark):
    rng = random.Random(0)
    parents, expected = [], []
    for node in range(1500):
        parent = (
            None if node in (0, 1, 1400) else max(node - rng.choice([1] * 9 + [3]), 0)
        )
        root, depth = (node, -1) if parent is None else expected[parent][1:]
        parents.append((node, parent))
        expected.append((node, root, depth + 1))
    roots = find_roots(spark.createDataFrame(parents, "node bigint, parent bigint"))
    assert collect_values(roots, "node", "root", "depth") == expected


def test_find_reachable_nodes_excludes_disconnected_paths(spark):
    edges = spark.range(100).selectExpr("id AS node", "id + 3 AS next")
    start_nodes = spark.createDataFrame([(1,), (50,), (61,)], "node bigint")
    expected = sorted({*range(1, 103, 3), *range(50, 103, 3)})
    assert collect_values(find_reachable_nodes(start_nodes, edges), "node") == expected


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = list(range(400))
    random.Random(0).shuffle(nodes)
    groups = [nodes[:250], nodes[250:252], nodes[252:]]
    edges = [*zip(groups[0], groups[0][1:]), tuple(groups[1]), (500, 500)]
    edges += [(groups[2][0], neighbor) for neighbor in groups[2]] * 2
    components = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = sorted(
        (node, min(group)) for group in groups for node in group if node != min(group)
    )
    assert collect_values(components, "node", "component") == expected


@pytest.mark.parametrize(("iterations", "part_edges"), [(1, 100), (6, 100), (6, 1)])
def test_page_rank_with_cycles_and_dangling_nodes(spark, iterations, part_edges):
    weights = {(0, 1): 3, (1, 0): 1, (1, 2): 2, (3, 2): 5, (4, 3): 1, (0, 4): 1}
    edges = [(*edge, weight) for edge, weight in weights.items()]
    edges = spark.createDataFrame(edges, "node bigint, target bigint, weight bigint")
    scores = page_rank(
        spark.range(7).toDF("node"), edges, iterations, part_edges=part_edges
    )
    expected = reference_page_rank(range(7), weights, iterations)
    assert_same_rows(
        scores, [{"node": node, "score": score} for node, score in expected.items()]
    )


def test_page_rank_does_not_reshuffle_cached_edges(
    spark, configure, monkeypatch, capsys
):
    def explain_and_stage(df):
        df.explain()
        return stage(df)

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(graphs, "stage", explain_and_stage)
    edges = spark.range(50).selectExpr("id % 7 AS node", "id AS target", "1 AS weight")
    scores = page_rank(spark.range(50).toDF("node"), edges, iterations=2, part_edges=3)
    assert sum(collect_values(scores, "score")) == pytest.approx(1)
    plans = capsys.readouterr().out
    assert "InMemoryTableScan" in plans
    assert not re.search(
        r"Exchange.*\n(.*- (Filter|Project) .*\n)*.*InMemoryTableScan", plans
    )
