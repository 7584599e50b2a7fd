"""Tests for the physical plan properties that let the jobs scale to a large call history."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from ringmeter.functions.clock import get_max_timestamp
from ringmeter.operators.keyed import left_join_null_safe, top_n_per_key
from ringmeter.plans import admission, intake, journeys, metrics
from ringmeter.queries.catalogue import QUERIES
from ringmeter.sources.inputs import Inputs
from tests.compare import assert_matches_sql, collect_tuples
from tests.rows import at, call, make_event, make_df, write_tables

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
UNTRUNCATED_FILTERS = {"spark.sql.maxMetadataStringLength": "10000"}

# Reports that return one row per call, event or agent, or sort such rows in an intermediate stage.
LARGE_REPORTS = [
    "abandoned_call_recovery",
    "agent_hourly_occupancy",
    "agent_overlapping_calls",
    "agent_scorecard",
    "agent_work_sessions",
    "agents_by_skill",
    "arrival_lag_report",
    "call_outcome_cube",
    "duplicate_call_report",
    "live_rolling_per_arrival",
    "live_snapshot_expiry",
    "metric_run_changes",
    "observed_first_call_resolution",
    "quality_review_sample",
    "queue_peak_concurrency",
    "transfer_flows",
]


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def written_plans(plan, monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture
def read(spark, sample_dir):
    return Inputs(spark, sample_dir).read


@pytest.mark.parametrize("name", LARGE_REPORTS)
def test_report_requires_no_broadcast_or_single_partition(
    spark, sample_dir, configured, plan, monkeypatch, name
):
    monkeypatch.setattr("ringmeter.operators.keyed.MAX_BROADCAST_BYTES", 0)
    with configured(NO_BROADCASTS):
        plan_text = plan(QUERIES[name](spark, sample_dir))
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python", plan_text)


def test_metric_run_scans_once_with_predicate_pushdown_and_column_pruning(
    read, configured, plan
):
    calls_df = read("calls")
    with configured(UNTRUNCATED_FILTERS):
        (scan,) = re.findall(
            "FileScan.*",
            plan(metrics.run_at(calls_df, get_max_timestamp(calls_df, "created_at"))),
        )
    assert "GreaterThanOrEqual(ended_at," in scan
    assert "call_id" not in scan and "customer_phone" not in scan


def test_backfill_shuffles_aggregates_before_expanding_them_into_runs(
    spark, tmp_path, written_plans
):
    QUERIES["analyser_backfill"](spark, write_tables(tmp_path, calls=[call("a")]))
    (plan_text,) = written_plans
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, 2)
    assert "calculated_at" not in plan_text.partition("Exchange")[2]


def test_infrequent_callers_are_shuffled_once_for_join_and_once_for_write(
    spark, tmp_path, written_plans
):
    calls = [call(str(n), customer_phone=f"+0 {n}") for n in range(20)]
    assert (
        QUERIES["stream_caller_sessions"](
            spark, write_tables(tmp_path, calls=calls)
        ).count()
        == 20
    )
    (plan_text,) = written_plans
    assert plan_text.count("Exchange") == 2


def test_only_frequent_callers_are_preaggregated_per_slot(spark):
    infrequent_calls = [
        call(f"rare {n}", customer_phone=f"+0 2{n // 2}") for n in range(10)
    ]
    hot_key_calls = [call(f"busy {n}", ended_at=at(n)) for n in range(60)]
    partial_sessions_df = journeys.build_partial_sessions(
        make_df(spark, "calls", infrequent_calls + hot_key_calls)
    )
    assert (
        collect_tuples(partial_sessions_df, "calls_count") == [(1,)] * 10 + [(30,)] * 2
    )


def test_rolling_metrics_shuffle_by_timestamp_once_without_hash_columns(
    spark, tmp_path, plan
):
    plan_text = plan(
        QUERIES["live_rolling_per_arrival"](
            spark, write_tables(tmp_path, call_events=[make_event(1)])
        )
    )
    assert plan_text.count("hashpartitioning(arrived_at") == 1
    assert (
        plan_text.count("Exchange") == 4
        and "xxhash64" not in plan_text.partition("Exchange")[2]
    )


def test_dashboard_query_pushes_down_latest_run_filter(
    spark, sample_dir, configured, plan
):
    with configured(UNTRUNCATED_FILTERS):
        plan_text = plan(QUERIES["latest_queue_metrics"](spark, sample_dir))
    assert "EqualTo(calculated_at," in plan_text and "Join" not in plan_text


def test_message_is_decoded_once_regardless_of_fields_used(read, plan):
    events_df = intake.decoded_events(intake.decode_messages(read("topic_messages")))
    plan_text = plan(
        admission.filter_valid_events(
            admission.validate_events(events_df, read("agents"), read("queues"))
        )
    )
    # One from_json for plain payloads, plus a fallback that is evaluated only for the rest.
    assert plan_text.count("from_json(") == 2


@pytest.mark.parametrize("excess", [0, 1])
def test_call_ids_are_broadcast_only_up_to_threshold(read, configured, plan, excess):
    max_ids = admission.MAX_BROADCAST_IDS + excess
    with configured(NO_BROADCASTS):
        plan_text = plan(
            admission.filter_new_events(read("call_events"), read("calls"), max_ids)
        )
    assert ("Broadcast" in plan_text, "SortMergeJoin" in plan_text) == (
        not excess,
        bool(excess),
    )


@pytest.mark.parametrize("limit", [0, 10**8])
def test_broadcast_threshold_does_not_affect_results(
    spark, awkward_dir, configured, plan, monkeypatch, limit
):
    monkeypatch.setattr("ringmeter.operators.keyed.MAX_BROADCAST_BYTES", limit)
    with configured(NO_BROADCASTS):
        result_df = QUERIES["live_snapshot_expiry"](spark, awkward_dir)
        assert ("BroadcastHashJoin" in plan(result_df)) == bool(limit)
        assert_matches_sql(result_df, "live_snapshot_expiry", awkward_dir)


def test_top_n_applies_partial_limit_before_shuffle(read, plan):
    plan_text = plan(top_n_per_key(read("calls"), ["queue_id"], ["call_id"], 10))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text)


def test_cube_expands_grouping_sets_after_counting_callers(spark, tmp_path, plan):
    plan_text = plan(
        QUERIES["call_outcome_cube"](spark, write_tables(tmp_path, calls=[call("a")]))
    )
    (expand_node,) = re.findall("(?:Generate|Expand) .*", plan_text)
    assert "customer_phone" not in expand_node
    assert plan_text.count("FileScan") == 1 and "collect_" not in plan_text


def test_null_safe_left_join_splits_skewed_partition(spark, configured, plan):
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    input_df = spark.range(60_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 1000) AS key"
    )
    with configured(NO_BROADCASTS | skew_join_conf):
        joined_df = (
            left_join_null_safe(input_df, input_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .max("id", "count")
        )
        joined_df.collect()
        assert "SortMergeJoin(skew=true)" in plan(joined_df)
