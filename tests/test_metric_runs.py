"""Tests for metric runs and their downstream consumers, using hand-computed expected values."""

import json
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from ringmeter.functions.clock import utc_day
from ringmeter.functions.measures import OVERALL_KPIS
from ringmeter.jobs import analyser, daily
from ringmeter.jobs.dashboard import DIRECTORIES, refresh, refresh_directory
from ringmeter.plans import dashboard, metrics, run_history, serving
from ringmeter.queries.catalogue import QUERIES, get_reference_sql
from ringmeter.settings import RunSettings
from ringmeter.sources.inputs import Inputs
from tests.compare import assert_matches_sql, records, run_sql, collect_tuples
from tests.rows import make_agent, at, call, make_df, make_metric


def run_metrics(spark, calls, **settings):
    metrics_df = metrics.run_at(
        make_df(spark, "calls", calls), at(), RunSettings(**settings)
    )
    return {
        (window, queue_id, name): value
        for _, window, queue_id, name, value in collect_tuples(metrics_df)
    }


def test_run_without_calls_returns_only_zeroed_overall_kpis(spark):
    assert run_metrics(spark, []) == {
        (window, None, name): 0 for window in ("2m", "10m") for name in OVERALL_KPIS
    }


def test_window_has_inclusive_start_and_no_upper_bound(spark):
    end_times = [at(-10, micros=-1), at(-10), at(-2, micros=-1), at(-2), at(500)]
    values = run_metrics(spark, [call(str(end), ended_at=end) for end in end_times])
    assert (
        values["2m", None, "calls_count"] == values["2m", "sales", "calls_count"] == 2
    )
    assert (
        values["10m", None, "status_completed"]
        == values["10m", None, "agent_calls_ann"]
        == 4
    )
    assert ("2m", None, "status_completed") not in values


def test_fcr_rate_divides_flagged_calls_of_any_status_by_completed_calls(spark):
    flagged = {"status": "transferred", "is_first_call_resolution": True}
    assert (
        run_metrics(spark, [call("a", **flagged), call("b", **flagged), call("c")])[
            "2m", None, "fcr_rate"
        ]
        == 200
    )
    abandoned_only = run_metrics(
        spark, [call("a", status="abandoned", is_first_call_resolution=True)]
    )
    assert (
        abandoned_only["2m", None, "fcr_rate"],
        abandoned_only["2m", None, "abandonment_rate"],
    ) == (0, 100)
    assert ("10m", None, "agent_calls_ann") not in abandoned_only


def test_windows_are_configurable_and_handle_time_does_not_overflow(spark):
    long_call = call(
        "a", ended_at=at(-30), talk_seconds=2**31 - 1, hold_seconds=2**31 - 1
    )
    values = run_metrics(
        spark,
        [long_call],
        windows={"1h": timedelta(hours=1), "30s": timedelta(seconds=30)},
    )
    assert values["1h", None, "avg_handle_time"] == 2**32 + 18
    assert (
        values["1h", None, "status_completed"],
        values["30s", None, "calls_count"],
    ) == (1, 0)
    with pytest.raises(ValueError):
        RunSettings(windows={})


def test_rerun_overwrites_previous_attempt_and_expired_runs_are_deleted(spark, store):
    existing_metrics = [
        make_metric(1, "calls_count", 1, calculated_at=at(-60, micros=-1)),
        make_metric(2, "calls_count", 2, calculated_at=at(-60)),
    ]
    store.table("global_metrics").append(
        make_df(spark, "global_metrics", existing_metrics)
    )
    analyser.run_once(store, at())
    store.table("calls").append(make_df(spark, "calls", [call("a")]))
    written_count = analyser.run_once(store).count()

    stored_df = store.table("global_metrics").read()
    assert (
        stored_df.count()
        == stored_df.select("id").distinct().count()
        == written_count + 1
    )
    markers_df = stored_df.filter(serving.IS_RUN_MARKER).filter("time_window = '10m'")
    assert collect_tuples(markers_df, "calculated_at", "value") == [
        (at(-60), 2),
        (at(), 1),
    ]


def test_backfill_is_idempotent(spark, tmp_path):
    calls_df = make_df(spark, "calls", [call("a")])
    first_result = collect_tuples(analyser.backfill(calls_df, str(tmp_path)).read())
    assert sorted({row[0] for row in first_result}) == [
        at(minutes) for minutes in range(0, 11, 2)
    ]
    assert (
        collect_tuples(analyser.backfill(calls_df, str(tmp_path)).read())
        == first_result
    )


def test_single_day_backfill_includes_calls_before_midnight_and_preserves_other_days(
    spark, tmp_path
):
    def collect_run_markers(table):
        markers_df = (
            table.read().filter(serving.IS_RUN_MARKER).filter("time_window = '10m'")
        )
        return collect_tuples(markers_df, "calculated_at", "value")

    late_evening_calls = [call(call_id, ended_at=at(714)) for call_id in "ab"]
    analyser.backfill(make_df(spark, "calls", late_evening_calls[:1]), str(tmp_path))
    updated_table = analyser.backfill(
        make_df(spark, "calls", late_evening_calls),
        str(tmp_path),
        days=[date(2025, 3, 9)],
    )
    assert collect_run_markers(updated_table) == [
        (at(minute), 1 if minute < 720 else 2) for minute in range(714, 725, 2)
    ]


def test_backfill_counts_duplicate_and_incomplete_calls_across_midnight(
    spark, tmp_path
):
    before_midnight = {"ended_at": at(719)}
    calls = [
        *[call("twice", **before_midnight)] * 2,
        call(
            "no agent or queue",
            agent_id=None,
            queue_id=None,
            wait_seconds=None,
            **before_midnight,
        ),
        call("no status", status=None, **before_midnight),
        call("empty names", agent_id="", queue_id="", **before_midnight),
        call("no end", ended_at=None),
    ]
    runs_df = analyser.backfill(make_df(spark, "calls", calls), str(tmp_path)).read()
    counts_df = runs_df.filter(
        "time_window = '10m' AND (name IS NULL OR name RLIKE 'calls|status')"
    )
    expected_per_run = [
        (None, None, 1),
        (None, "agent_calls_", 1),
        (None, "agent_calls_ann", 2),
        (None, "calls_count", 1),
        (None, "calls_count", 5),
        (None, "status_completed", 4),
        ("", "calls_count", 1),
        ("sales", "calls_count", 3),
    ]
    expected = [
        (at(minute), "10m", *row)
        for minute in range(720, 729, 2)
        for row in expected_per_run
    ]
    assert collect_tuples(counts_df) == expected
    waits_df = runs_df.filter(
        "time_window = '2m' AND name = 'avg_wait_seconds' AND value > 0"
    )
    assert collect_tuples(waits_df, "queue_id", "value") == [
        (None, 8),
        ("", 10),
        ("sales", 10),
    ]
    assert (
        analyser.backfill(make_df(spark, "calls", []), str(tmp_path)).read().isEmpty()
    )


def test_backfill_splits_skewed_day_across_partitions_and_colocates_small_days(spark):
    low_volume_calls = [
        call(f"quiet {day}", ended_at=at(day * 24 * 60)) for day in range(1, 21)
    ]
    high_volume_calls = [call(f"busy {n}", agent_id=str(n)) for n in range(400)]
    runs_df = metrics.compute_backfill_runs(
        make_df(spark, "calls", low_volume_calls + high_volume_calls).coalesce(1)
    )
    day_partitions = collect_tuples(
        runs_df.select(utc_day("calculated_at"), spark_partition_id()).distinct()
    )
    days, partition_ids = zip(*day_partitions)
    assert days.count(at().date()) > 4
    assert len(day_partitions) < len(set(days)) + len(set(partition_ids))


def test_computed_runs_have_no_audit_findings(spark, awkward_tables):
    runs_df = metrics.compute_backfill_runs(
        make_df(spark, "calls", awkward_tables["calls"])
    ).selectExpr("*", "0 AS id")
    findings = collect_tuples(
        run_history.audit_runs(runs_df).filter("agent_calls > 0 OR status_calls = 0"),
        "findings",
    )
    assert findings == [([],)] * len(findings) and len(findings) > 50


def test_display_text_rounds_exact_values_and_marks_missing_values(spark):
    display_cases = {
        "calls_count": (1234567.5, "1234568"),
        "avg_wait_seconds": (-2.5, "-2 s"),
        "sla_percent": (12.25, "12.3%"),
        "avg_customer_rating": (4, "4.0 of 5"),
        "avg_sentiment": (-0.001, "-0.00"),
        "fcr_rate": (0.15, "0.1%"),
        "transfer_rate": (-1234.25, "-1234.3%"),
        "avg_talk_seconds": (-0.5, "0 s"),
    }
    rows = [
        make_metric(metric_id, name, value)
        for metric_id, (name, (value, _)) in enumerate(display_cases.items())
    ]
    grid_df = dashboard.kpi_grid(
        serving.LatestRuns(make_df(spark, "global_metrics", rows))
    )
    expected = {
        name: display_cases[name][1] if name in display_cases else "\N{EM DASH}"
        for name in OVERALL_KPIS
    }
    assert dict(collect_tuples(grid_df, "name", "text_10m")) == expected


def test_dashboard_documents_match_reference_sql(spark, awkward_dir):
    def get_reference_rows(query):
        return sorted(
            records(run_sql(get_reference_sql(query), awkward_dir)),
            key=lambda row: row.pop("position", 0),
        )

    documents = {
        row["document"]: row
        for row in records(QUERIES["dashboard_refresh"](spark, awkward_dir))
    }
    bodies = {name: json.loads(row["body"]) for name, row in documents.items()}
    overall_rows = get_reference_rows("latest_overall_metrics")
    queue_rows = get_reference_rows("latest_queue_metrics")
    latest, queues = {}, {}
    for row in overall_rows:
        window = latest.setdefault(
            row["time_window"], {"calculated_at": row["calculated_at"]}
        )
        window[row["name"]] = row["value"]
    for row in queue_rows:
        queues.setdefault(row["time_window"], {}).setdefault(row["queue_id"], {})[
            row["name"]
        ] = row["value"]
    for window in bodies["latest"].values():
        window["calculated_at"] = datetime.fromisoformat(window["calculated_at"])

    statuses = [
        {"status": row["status"], "count": row["count"]}
        for row in get_reference_rows("status_distribution")
    ]
    assert bodies == {
        "latest": latest,
        "queues": queues,
        "status_distribution": statuses,
        "top_agents": get_reference_rows("top_agents"),
    }
    assert [documents[name]["entries"] for name in dashboard.DOCUMENTS] == [
        len(overall_rows),
        len(queue_rows),
        len(statuses),
        10,
    ]
    assert {row["run_at"] for row in documents.values()} == {
        latest["10m"]["calculated_at"]
    }


def test_document_files_default_to_zeros_and_are_overwritten_on_refresh(
    spark, tmp_path
):
    def refresh_and_read_documents(rows):
        refresh(
            make_df(spark, "global_metrics", rows),
            make_df(spark, "agents", [make_agent("ann")]),
            str(tmp_path),
        )
        return {
            path.stem: json.loads(path.read_text()) for path in tmp_path.glob("[!.]*")
        }

    empty = refresh_and_read_documents([])
    assert (empty["queues"], empty["status_distribution"], empty["top_agents"]) == (
        {},
        None,
        None,
    )
    assert [
        empty["latest"][window][name]
        for window in ("2m", "10m")
        for name in OVERALL_KPIS
    ] == [0] * 20
    populated = refresh_and_read_documents(
        [make_metric(1, "calls_count", 3), make_metric(2, "status_completed", 3)]
    )
    assert populated.keys() == set(dashboard.DOCUMENTS)
    assert populated["status_distribution"] == [{"status": "completed", "count": 3}]


def test_directory_documents_match_reference_sql(spark, awkward_dir):
    entries = collect_tuples(QUERIES["directory_documents"](spark, awkward_dir))
    for document, query in zip(
        DIRECTORIES, ("active_agents", "active_queues", "recent_overall_metrics")
    ):
        expected = sorted(
            records(run_sql(get_reference_sql(query), awkward_dir)),
            key=lambda row: row["position"],
        )
        actual = [
            {"position": position} | json.loads(entry)
            for name, position, _, entry in entries
            if name == document
        ]
        for row in actual:
            row.update(
                {
                    name: datetime.fromisoformat(row[name])
                    for name in row.keys() & {"calculated_at"}
                }
            )
        assert actual == expected
        assert [row[2] for row in entries if row[0] == document] == [
            str([*row.values()][1]) for row in expected
        ]


def test_agent_directory_is_readable_in_order_without_spark_and_fully_overwritten(
    spark, configured, tmp_path
):
    def refresh_and_read_entries(agents):
        with configured({"spark.sql.adaptive.enabled": "false"}):
            refresh_directory(
                "agent_directory", make_df(spark, "agents", agents), str(tmp_path)
            )
        part_files = json.loads((tmp_path / "agent_directory.json").read_text())[
            "files"
        ]
        return [
            json.loads(line)["entry"]
            for part in part_files
            for line in (tmp_path / part).read_bytes().splitlines()
        ]

    agents = [
        make_agent(f"{n:02d}", full_name=f'{n:02d} "Ж"\\\n', skills=["a", None, "a"])
        for n in range(40)
    ]
    entries = refresh_and_read_entries(agents[::-1])
    assert entries == [agent | {"hire_date": "2020-01-01"} for agent in agents]
    assert refresh_and_read_entries([]) == []
    assert refresh_and_read_entries(agents[:1]) == entries[:1]
    assert len(list((tmp_path / "agent_directory").iterdir())) == 2


def test_daily_totals_merge_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    calls_df = Inputs(spark, awkward_dir).read("calls")
    partial = daily.merge_daily_totals(
        calls_df, str(tmp_path), through=date(2025, 3, 8)
    )
    complete = daily.merge_daily_totals(calls_df, str(tmp_path))
    rerun = daily.merge_daily_totals(calls_df, str(tmp_path))
    assert (partial.version, complete.version, rerun.version) == (2, 4, 4)
    assert_matches_sql(rerun.read().drop("parts"), "daily_totals_merge", awkward_dir)


def test_archive_manifest_matches_control_totals(spark, awkward_dir):
    manifest = QUERIES["calls_archive_by_day"](spark, awkward_dir).toArrow()
    assert min(manifest["file_count"].to_pylist()) >= 1
    assert_matches_sql(
        manifest.drop_columns("file_count"), "archive_control_totals", awkward_dir
    )


def test_rearchiving_a_day_overwrites_only_its_partition(spark, tmp_path):
    first_day = date(2025, 3, 8)
    second_day = date(2025, 3, 9)
    archive_path = str(tmp_path)
    original_df = make_df(spark, "calls", [call("a"), call("b", ended_at=at(720))])
    daily.archive_calls(original_df, archive_path)
    daily.archive_calls(
        make_df(spark, "calls", [call("x"), call("y", ended_at=at(720))]),
        archive_path,
        days=[second_day],
    )
    assert collect_tuples(
        daily.read_archived_day(spark, archive_path, first_day)
    ) == collect_tuples(original_df.filter("call_id = 'a'"))
    assert collect_tuples(
        daily.read_archived_day(spark, archive_path, second_day), "call_id"
    ) == [("y",)]
    assert (
        len(daily.read_archived_day(spark, archive_path, second_day).inputFiles()) == 1
    )
