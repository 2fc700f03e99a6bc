"""Tests that compare the generic operators with brute-force results, using a multi-partition Spark session."""

import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from haulhouse.model.source import SOURCE_TABLES, VEHICLES
from haulhouse.model.star import STAR_TABLES
from haulhouse.operators.combine import run_in_parallel
from haulhouse.operators.conform import conform
from haulhouse.operators.diff import snapshot_diff
from haulhouse.operators.intervals import overlapping_pairs
from haulhouse.operators.keys import with_dense_key
from haulhouse.operators.quantiles import frequency_distribution, median, percentile
from haulhouse.operators.ranking import stratified_sample
from haulhouse.operators.scan import after, before, overall, with_window_aggregates
from haulhouse.operators.similarity import find_one_edit_pairs
from haulhouse.session import create_child_session
from tests.support.compare import assert_same_rows, rows
from tests.support.extracts import at

# Skewed group keys: over half of the rows share one hot key, and a sizable share have a null key.
GROUPS = ["hot"] * 12 + [None] * 4 + list("abcdef")


@pytest.mark.parametrize(
    "table", [*SOURCE_TABLES, *STAR_TABLES], ids=lambda table: table.name
)
def test_conform_enforces_declared_schema(spark, table):
    required = [field.name for field in reversed(table.required)]
    input_df = spark.range(1).select(
        "id", *(F.lit("1").alias(name) for name in required)
    )
    assert conform(input_df, table).dtypes == [
        (field.name, field.data_type.simpleString()) for field in table.fields
    ]
    with pytest.raises(ValueError, match=required[0]):
        conform(input_df.drop(required[0]), table)


def test_conform_rounds_decimals_and_nulls_empty_or_overflowing_values(spark):
    schema = "plate string, model string, capacity_tons string"
    input_df = spark.createDataFrame([("P1", "", "-1.005"), ("", " ", "1000")], schema)
    assert rows(conform(input_df, VEHICLES), *input_df.columns) == [
        ("P1", None, Decimal("-1.01")),
        (None, " ", None),
    ]


@pytest.mark.parametrize("files", [1, 7])
def test_dense_keys_follow_sort_order_regardless_of_partitioning(cluster_like, files):
    pairs = [
        (i % 3, f"{prefix}{i}") for i in range(150) for prefix in ("a", "B", "～", "🚚")
    ]
    input_df = cluster_like.createDataFrame(pairs, "rank int, id string").repartition(
        files
    )
    sorted_pairs = sorted(pairs, key=lambda pair: (-pair[0], pair[1]))
    keyed_df = with_dense_key(input_df, [F.desc("rank"), "id"], "key", start=10)
    assert_same_rows(
        keyed_df, [(key, *pair) for key, pair in enumerate(sorted_pairs, 10)]
    )


@pytest.mark.parametrize("partition_by", [["team"], []])
def test_window_aggregates_match_brute_force(cluster_like, partition_by):
    rng = Random(1)
    data = [
        (rng.choice(GROUPS), step, rng.choice([None, -3, 1, 8, step]))
        for step in range(300)
    ]
    result_df = with_window_aggregates(
        cluster_like.createDataFrame(data, "team string, step int, value int"),
        partition_by,
        ["step"],
        sum_before=before(F.sum, "value"),
        max_before=before(F.max, "value"),
        next_step=after(F.min, "step"),
        total=overall(F.sum, "value"),
    )

    def compute_expected_row(team, step, value):
        group = [row for row in data if not partition_by or row[0] == team]
        earlier = [v for _, s, v in group if s < step and v is not None]
        next_step = min((s for _, s, _ in group if s > step), default=None)
        return (
            team,
            step,
            value,
            sum(earlier),
            max(earlier, default=None),
            next_step,
            sum(v or 0 for *_, v in group),
        )

    assert_same_rows(result_df, [compute_expected_row(*row) for row in data])


def test_window_aggregates_split_single_group_across_partitions(cluster_like):
    single_group_df = cluster_like.range(10_000).withColumn("team", F.lit("hot"))
    result_df = with_window_aggregates(
        single_group_df, ["team"], ["id"], place=before(F.sum, F.lit(1))
    )
    partition_counts = result_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("place") == F.col("id"))
    )
    sizes = [size for _, size in rows(partition_counts)]
    assert sum(sizes) == 10_000
    assert max(sizes) < 5_000


def test_quantiles_are_exact(cluster_like):
    rng, groups = Random(2), defaultdict(list)
    data = [
        (rng.choice(GROUPS), rng.choice([None, 5, 5, rng.randint(-99, 99)]))
        for _ in range(500)
    ]
    for team, value in data:
        groups[team] += [] if value is None else [value]
    freq_df = frequency_distribution(
        cluster_like.createDataFrame(data, "team string, value int"), ["team"], "value"
    )
    assert_same_rows(
        freq_df.groupBy("team").agg(
            median("value"), percentile("value", 50), percentile("value", 90)
        ),
        [
            (
                team,
                float(statistics.median(vals)),
                statistics.median_low(vals),
                sorted(vals)[(9 * len(vals) - 1) // 10],
            )
            for team, vals in groups.items()
        ],
    )


def test_overlaps_of_any_length_are_found_exactly_once(cluster_like):
    rng = Random(3)
    durations = [0.000001, 0.5, 899, 900, 901, 7200, 7201, 57_600, 10**6, 10**9, 10**11]
    starts = [
        at("1969-12-31 12:00") + timedelta(seconds=450 * rng.randint(0, 250))
        for _ in range(150)
    ]
    data = [
        (rng.choice("aab"), n, s, s + timedelta(seconds=rng.choice(durations)))
        for n, s in enumerate(starts)
    ]
    intervals = cluster_like.createDataFrame(
        data, "team string, id int, opens timestamp_ntz, closes timestamp_ntz"
    )
    assert_same_rows(
        overlapping_pairs(intervals, "team", "id", "opens", "closes"),
        [
            (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
            for a, b in combinations(data, 2)
            if a[0] == b[0] and a[2] < b[3] and b[2] < a[3]
        ],
    )


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_string_pairs_within_one_edit_are_found_exactly_once(cluster_like):
    rng = Random(4)
    data = [(n, "".join(rng.choices("añ🚚 ", k=rng.randint(0, 5)))) for n in range(150)]
    names = cluster_like.createDataFrame([*data, (150, None)], "id int, name string")
    pairs = find_one_edit_pairs(names, "id", "name", block_rows=4)
    distances = [
        (a, b, edit_distance(left, right))
        for (a, left), (b, right) in combinations(data, 2)
    ]
    assert_same_rows(
        rows(pairs, "first.id", "second.id", "edit_distance"),
        [row for row in distances if row[2] <= 1],
    )


def test_stratified_sample_is_deterministic_for_a_given_seed(cluster_like):
    def draw_sample(session, partitions: int, seed: int) -> list[tuple]:
        population = (
            session.range(430)
            .selectExpr("id", "if(id < 400, NULL, 'small') AS kind")
            .repartition(partitions)
        )
        return sorted(rows(stratified_sample(population, ["kind"], "id", 50, seed)))

    sample = draw_sample(cluster_like, partitions=1, seed=7)
    assert Counter(row[1:] for row in sample) == {
        (None, 400, 8.0): 50,
        ("small", 30, 1.0): 30,
    }
    assert draw_sample(cluster_like, partitions=5, seed=7) == sample
    assert draw_sample(cluster_like, partitions=1, seed=8) != sample

    low_threshold_session = create_child_session(
        cluster_like, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}
    )
    assert draw_sample(low_threshold_session, partitions=3, seed=7) == sample


def test_snapshot_diff_supports_composite_keys(spark):
    schema = "site string, bay int, note string, load int"
    old = spark.createDataFrame(
        [("a", 1, "", 1), ("a", 2, "x", 1), ("b", 1, None, None)], schema
    )
    new = spark.createDataFrame(
        [("a", 1, None, 1), ("a", 2, "X", None), ("c", 1, None, None)], schema
    )
    assert_same_rows(
        snapshot_diff(old, new, ["site", "bay"]),
        [
            ("a", 2, "changed", "note,load"),
            ("b", 1, "removed", None),
            ("c", 1, "added", None),
        ],
    )


def test_snapshot_diff_supports_key_only_tables(spark):
    differences = snapshot_diff(spark.range(2), spark.range(1, 3), ["id"])
    assert_same_rows(differences, [(0, "removed", None), (2, "added", None)])


def test_run_in_parallel_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
