"""Test joins, windows and aggregations on skewed data, where one key holds at least a third of the rows."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations, groupby

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit, repeat, spark_partition_id, struct

from areajoin.functions.clock import hour_start, seconds_between, week_start
from areajoin.operators.cooccurrence import count_shared_members
from areajoin.operators.groups import exact_median, first_per_key, repeat_rows
from areajoin.operators.sessions import merge_sessions
from areajoin.operators.timeline import Timeline
from areajoin.plans import settings
from areajoin.plans.joins import HotKeys, measure, salted_join
from tests.comparing import assert_same_rows, collect_rows

START = datetime(2024, 3, 10)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(cramped, how):
    left_df = cramped.createDataFrame(
        [(1, "same")] * 400 + [(None, "x")] * 90 + [(2, "y"), (3, "z")],
        "k int, a string",
    )
    right_df = cramped.createDataFrame(
        [(1, 10), (1, 11), (2, 20), (None, 0)], "k bigint, b int"
    )
    assert_same_rows(
        collect_rows(salted_join(left_df, right_df, ["k"], how)),
        collect_rows(left_df.join(right_df, "k", how)),
    )


def test_salted_join_spreads_identical_hot_key_rows_across_partitions(cramped):
    session = cramped.newSession()
    session.conf.set(settings.ROWS_PER_TASK, 100)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 8)
    joined_df = salted_join(
        session.range(3000, numPartitions=16).selectExpr("0L AS id"),
        session.range(1),
        ["id"],
    )
    rows_per_partition = Counter(collect_rows(joined_df.select(spark_partition_id())))
    assert (
        rows_per_partition.total() == 3000 and max(rows_per_partition.values()) < 1500
    )


def test_detects_all_hot_keys_at_high_cardinality(cramped):
    hot_keys = HotKeys.among(
        cramped.range(41 * 12_000).selectExpr("id % 12000 AS id"), ["id"]
    )
    assert hot_keys.mark(cramped.range(12_000)).filter("_parts >= 2").count() == 12_000


def test_chained_salted_joins_compute_a_derived_input_once(cramped):
    rows_computed = cramped.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    df = cramped.range(50).distinct().mapInArrow(count_rows, "id bigint")
    for _ in range(3):
        df = salted_join(df, cramped.range(50), ["id"])
    assert (df.count(), rows_computed.value) == (50, 50)


def test_timeline_splits_hot_key_burst_into_slices(cramped):
    burst_df = cramped.range(600).selectExpr(
        "1 key", f"TIMESTAMP_NTZ '{START}' + id * INTERVAL '0.002' SECOND AS time"
    )
    slice_counts_df = (
        Timeline(burst_df, ["key"], ["time"]).sliced(burst_df).groupBy("_slice").count()
    )
    assert max(
        count for _, count in collect_rows(slice_counts_df)
    ) <= settings.rows_per_task(cramped)


def test_measured_size_includes_nested_strings(spark):
    df = spark.range(100).select(array(struct(repeat(lit("港"), 1000))).alias("nested"))
    measured = measure(df)
    assert measured.count == 100 and 300_000 < measured.size < 320_000


def test_measure_does_not_double_count_retried_tasks(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    measured = measure(
        spark.range(1000).mapInArrow(fail_on_first_attempt, "id bigint"),
        total=F.sum("id"),
    )
    assert (measured.count, measured.rows.count(), measured.stats.total) == (
        1000,
        1000,
        499_500,
    )


def test_timeline_results_are_independent_of_slicing(any_session):
    rng = random.Random(41)
    max_gap = timedelta(minutes=6)
    times = [
        START + timedelta(seconds=seconds) for seconds in rng.sample(range(50_000), 600)
    ]
    keys = ["hot"] * 60 + [str(i) for i in range(30)]
    events = sorted((rng.choice(keys), time, rng.random() < 0.8, 1) for time in times)
    expected_previous, expected_runs = [], []
    for key, key_events in groupby(events, lambda event: event[0]):
        prev_time, run_no = None, 0
        for _, time, state, _ in key_events:
            expected_previous.append((key, time, prev_time))
            if (
                prev_time is None
                or state != expected_runs[-1][2]
                or time - prev_time > max_gap
            ):
                run_no += 1
                expected_runs.append((key, run_no, state, time, time, 0))
            expected_runs[-1], prev_time = (
                *expected_runs[-1][:4],
                time,
                expected_runs[-1][5] + 1,
            ), time

    events_df = any_session.createDataFrame(
        events, "key string, time timestamp_ntz, state boolean, n int"
    )
    timeline = Timeline(events_df, ["key"], ["time"])
    result_df = timeline.with_previous(events_df, ["time"], "before").selectExpr(
        "key", "time", "before.time AS before"
    )
    assert_same_rows(collect_rows(result_df), expected_previous)
    assert_same_rows(
        collect_rows(timeline.runs(events_df, "state", "n", max_gap)), expected_runs
    )


def test_merge_sessions_gap_threshold_is_inclusive(spark):
    def make_session(start_minute: float, end_minute: float, sightings: int) -> tuple:
        return (
            "key",
            START + timedelta(minutes=start_minute),
            START + timedelta(minutes=end_minute),
            sightings,
        )

    sessions = [
        make_session(0, 200, 9),
        make_session(40, 40, 1),
        make_session(100, 100, 1),
        make_session(230, 230, 1),
        make_session(260.0001, 261, 2),
    ]
    sessions_df = spark.createDataFrame(
        sessions,
        "key string, first_time timestamp_ntz, last_time timestamp_ntz, sightings long",
    )
    merged_df = merge_sessions(sessions_df, ["key"], timedelta(minutes=30))
    assert_same_rows(
        collect_rows(merged_df),
        [make_session(0, 230, 12), make_session(260.0001, 261, 2)],
    )


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    earlier, later = (
        expr(f"TIMESTAMP_NTZ '2024-03-10 {time}'")
        for time in ("01:30:00", "02:45:00.5")
    )
    result_df = spark.range(1).select(
        hour_start(later), week_start(later), seconds_between(earlier, later)
    )
    assert collect_rows(result_df) == [
        (datetime(2024, 3, 10, 2), datetime(2024, 3, 4).date(), 4500.5)
    ]


def test_medians_are_exact(any_session):
    rng = random.Random(42)
    groups = {
        size: [rng.random() for _ in range(size)]
        for size in (1, 2, 3, 4, 101, 5000, 30_000)
    }
    groups[0] = [1.0] * 50 + [2.0] * 50
    df = any_session.createDataFrame(
        [(key, v) for key in groups for v in groups[key]], "key int, v double"
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert sorted(collect_rows(exact_median(df, ["key"], "v"))) == sorted(expected)


def test_first_per_key_preserves_entire_row(spark):
    df = spark.createDataFrame(
        [(1, 2, "b"), (1, None, None), (None, 5, "c")],
        "key int, place int, value string",
    )
    assert_same_rows(
        collect_rows(first_per_key(df, ["key"], ["place"])),
        [(1, None, None), (None, 5, "c")],
    )


def test_repeat_rows_produces_exact_copy_counts(cramped):
    counts = {"none": 0, "one": 1, "a task's worth": 40, "one more": 41, "many": 200}
    df = cramped.createDataFrame(list(counts.items()), "name string, copies bigint")
    assert Counter(
        name for (name,) in collect_rows(repeat_rows(df, "copies"))
    ) == +Counter(counts)


def test_count_shared_members_handles_skewed_member(any_session):
    rng, members = random.Random(43), defaultdict(set)
    for group in range(60):
        members[group] = {
            *rng.sample(range(1, 40), rng.randint(1, 5)),
            *([0] if group % 9 else []),
        }
    memberships_df = any_session.createDataFrame(
        [(g, m) for g in members for m in members[g]], "group int, member int"
    )
    shared_counts = [
        (a, b, len(members[a] & members[b])) for a, b in combinations(members, 2)
    ]
    assert_same_rows(
        collect_rows(count_shared_members(memberships_df)),
        [pair for pair in shared_counts if pair[2] >= 2],
    )
