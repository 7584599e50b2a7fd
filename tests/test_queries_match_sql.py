"""Tests that every query expressible in SQL returns the same result as its reference SQL."""

import random

import pytest

from ringmeter.queries.catalogue import QUERIES, get_reference_sql
from tests.compare import assert_matches_sql
from tests.rows import call, write_tables

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

# Jobs that look up a timestamp, a size or persisted state before building their plan.
LOOKUP_DRIVEN_QUERIES = [
    "active_agents",
    "agents_upsert",
    "analyser_schedule",
    "daily_kpi_rollup",
    "daily_totals_merge",
    "dashboard_read_replay",
    "history_ingest_stream",
    "live_queue_staffing",
    "live_snapshot_series",
    "live_snapshot_stream",
    "live_trend_last_minute",
    "metric_display_grid",
    "metrics_retention",
    "stream_agent_leaderboard",
    "stream_agent_state",
    "stream_caller_sessions",
    "stream_closed_intervals",
    "stream_overdue_callbacks",
    "stream_queue_windows",
    "top_agents",
    "transfer_final_outcomes",
]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = QUERIES[name](spark, data_dir).toArrow()
    assert result.num_rows > 0
    assert_matches_sql(result, name, data_dir)


@pytest.mark.parametrize("name", LOOKUP_DRIVEN_QUERIES)
def test_query_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    data_dir = write_tables(tmp_path)
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)


def test_cube_counts_caller_with_multiple_outcomes_once_per_cell(spark, tmp_path):
    column_values = {
        # Synthetic phone numbers, including withheld numbers and one hot key.
        "customer_phone": [None, "", "+0 0"] * 30
        + [f"+0 {number}" for number in range(1, 300)],
        "queue_id": ["sales", "Sales", "billing"],
        "call_type": ["inbound", "outbound", "callback"],
        "status": ["completed", "abandoned", "voicemail"],
        "disconnect_reason": [None, "", "timeout", "Timeout"],
        "wait_seconds": range(-5, 60),
    }
    random_choice = random.Random(1).choice
    calls = [
        call(
            f"c{n}",
            **{name: random_choice(values) for name, values in column_values.items()},
        )
        for n in range(2000)
    ]
    data_dir = write_tables(tmp_path, calls=calls)
    assert_matches_sql(
        QUERIES["call_outcome_cube"](spark, data_dir), "call_outcome_cube", data_dir
    )
