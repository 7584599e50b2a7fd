"""Boundary tests for the caller, agent, queue and data quality reports, using hand-computed expected values."""

from datetime import date

import pytest

from ringmeter.plans import agent_time, audits, journeys, service_levels
from tests.compare import collect_tuples
from tests.rows import make_agent, at, call, make_event, make_df, make_queue

TODAY, DAY = date(2025, 3, 8), 24 * 60


@pytest.fixture
def calls(spark):
    return lambda *rows: make_df(spark, "calls", rows)


@pytest.fixture
def events(spark):
    return lambda *rows: make_df(spark, "call_events", rows)


@pytest.fixture
def known(spark):
    return make_df(spark, "agents", [make_agent("ann")]), make_df(
        spark, "queues", [make_queue("sales")]
    )


def make_customer_call(phone, call_id, start, end=None, **overrides):
    return call(
        call_id,
        customer_phone=phone,
        started_at=start,
        ended_at=end or start,
        **overrides,
    )


def make_answered_call(call_id, start, end, **overrides):
    return call(call_id, answered_at=start, ended_at=end, **overrides)


def test_call_exactly_one_day_later_counts_as_repeat(calls):
    calls_df = calls(
        make_customer_call("1", "a", at(), is_first_call_resolution=True),
        make_customer_call("1", "again", at(DAY), status="abandoned"),
        make_customer_call("2", "b", at(), is_first_call_resolution=True),
        make_customer_call("2", "too late", at(DAY, micros=1), status="abandoned"),
        make_customer_call("3", "c", at()),
        make_customer_call(
            "3", "outbound", at(1), status="voicemail", call_type="outbound"
        ),
        make_customer_call("4", "d", at()),
        make_customer_call("4", "not after", at(), status="abandoned"),
        make_customer_call("", "withheld", at()),
    )
    assert collect_tuples(journeys.observed_resolution(calls_df)) == [
        (TODAY, "sales", 4, 2, 1, 1, 50, 75)
    ]


def test_missed_call_is_recovered_by_next_answered_call_within_one_day(calls):
    calls_df = calls(
        *(
            make_customer_call(phone, f"missed {phone}", at(), status="abandoned")
            for phone in ("1", "2", "3", "")
        ),
        make_customer_call("1", "redial", at(DAY)),
        make_customer_call("2", "unanswered", at(1), status="voicemail"),
        make_customer_call("2", "b", at(2)),
        make_customer_call("2", "a", at(2), call_type="callback"),
        make_customer_call("3", "too late", at(DAY, micros=1)),
        make_customer_call("", "withheld", at(1)),
    )
    assert collect_tuples(
        journeys.missed_call_recoveries(calls_df),
        "call_id",
        "outcome",
        "recovery_call_id",
        "recovery_seconds",
    ) == [
        ("missed ", "no_number", None, None),
        ("missed 1", "redialled", "redial", 86400),
        ("missed 2", "called_back", "a", 120),
        ("missed 3", "lost", None, None),
        ("unanswered", "called_back", "a", 60),
    ]


@pytest.fixture
def transfers(calls):
    """Return a transfer chain with gaps of zero and exactly ten minutes, plus a transfer with no next leg."""
    return calls(
        make_customer_call("1", "a", at(), at(1), status="transferred", wait_seconds=1),
        make_customer_call(
            "1",
            "b",
            at(1),
            at(2),
            status="transferred",
            queue_id="help",
            wait_seconds=20,
        ),
        make_customer_call(
            "1", "c", at(12), at(13), status="abandoned", wait_seconds=300
        ),
        make_customer_call("2", "d", at(), at(1), status="transferred", wait_seconds=7),
        make_customer_call("2", "too late", at(11, micros=1), at(12)),
    )


def test_transfer_flows_match_next_leg_within_ten_minutes(transfers):
    assert collect_tuples(journeys.transfer_flows(transfers)) == [
        ("help", "sales", 1, 100, 300, 1),
        ("sales", None, 1, 50, None, 0),
        ("sales", "help", 1, 50, 20, 0),
    ]


def test_transfer_outcomes_resolve_to_final_leg(transfers):
    assert collect_tuples(journeys.transfer_outcomes(transfers)) == [
        ("a", "c", "sales", "abandoned", 3, 321, True),
        ("b", "c", "sales", "abandoned", 2, 320, False),
        ("d", "d", "sales", "transferred", 1, 7, False),
    ]


def test_gap_of_exactly_30_minutes_starts_new_caller_session(calls):
    calls_df = calls(
        make_customer_call("1", "a", at(micros=1)),
        make_customer_call("1", "b", at(30), status="abandoned"),
        make_customer_call("1", "c", at(60)),
    )
    sessions_df = journeys.merge_sessions(journeys.build_partial_sessions(calls_df))
    assert collect_tuples(
        sessions_df,
        "first_ended_at",
        "calls_count",
        "abandoned",
        "wait_seconds",
        "last_status",
    ) == [
        (at(micros=1), 2, 1, 20, "abandoned"),
        (at(60), 1, 0, 10, "completed"),
    ]


def test_answered_call_at_deadline_fulfills_callback(events):
    arrivals = {"1": at(30), "2": at(30, micros=1), "3": at()}
    events_df = events(
        *(
            make_event(int(phone), customer_phone=phone, status="abandoned")
            for phone in arrivals
        ),
        *(
            make_event(10 + int(phone), customer_phone=phone, arrived_at=time)
            for phone, time in arrivals.items()
        ),
    )
    assert collect_tuples(
        journeys.unfulfilled_callbacks(
            journeys.callback_deadlines(events_df), events_df
        ),
        "event_id",
    ) == [(2,), (3,)]


def test_hourly_occupancy_counts_overlaps_once_and_treats_end_as_exclusive(calls):
    calls_df = calls(
        make_answered_call("a", at(), at(30)),
        make_answered_call("inside", at(5), at(10)),
        make_answered_call("b", at(45), at(120)),
    )
    assert collect_tuples(agent_time.hourly_occupancy(calls_df)) == [
        ("ann", at(), 3, 2700, 75),
        ("ann", at(60), 1, 3600, 100),
    ]


def test_gap_of_exactly_30_minutes_does_not_end_work_session(calls):
    calls_df = calls(
        make_answered_call("a", at(), at(10)),
        make_answered_call("b", at(40), at(50), queue_id="help"),
        make_answered_call("c", at(80, micros=1), at(90)),
    )
    assert collect_tuples(agent_time.work_sessions(calls_df)) == [
        ("ann", at(), at(50), 2, 2, 160, 1800),
        ("ann", at(80, micros=1), at(90), 1, 1, 80, 0),
    ]


def test_adjacent_calls_do_not_overlap(calls):
    calls_df = calls(
        make_answered_call("a", at(), at(10)),
        make_answered_call("b", at(10), at(20)),
        make_answered_call("c", at(12), at(30)),
        make_answered_call("d", at(19), at(21)),
    )
    assert collect_tuples(agent_time.overlapping_calls(calls_df)) == [
        ("c", "ann", 1, "b", 480),
        ("d", "ann", 2, "c", 120),
    ]


def test_interval_report_includes_empty_intervals_and_daily_running_totals(
    calls, known
):
    calls_df = calls(
        call("a", ended_at=at(30, micros=-1)),
        call("b", ended_at=at(30), status="abandoned", sla_met=False),
    )
    report = collect_tuples(service_levels.interval_report(calls_df, known[1]))
    assert len(report) == 48
    assert [row[1:] for row in report[23:27]] == [
        (at(-30), 0, 0, 0, 0, 0, 0, 0),
        (at(), 1, 1, 0, 10, 100, 1, 100),
        (at(30), 1, 0, 1, 10, 0, 2, 50),
        (at(60), 0, 0, 0, 0, 0, 2, 50),
    ]


def test_wait_equal_to_queue_target_meets_sla(calls, known):
    calls_df = calls(
        call("a"),
        call("b"),
        call("on target", wait_seconds=20, sla_met=False),
        call("over", wait_seconds=21),
        call("unanswered", status="abandoned"),
    )
    report_df = service_levels.compare_to_queue_targets(calls_df, known[1])
    assert collect_tuples(report_df) == [(TODAY, "sales", 20, 5, 80, 60, 2, 1, "fair")]


def test_slot_at_exactly_60_percent_or_without_calls_ends_sla_breach(calls):
    sla_flags = {
        0: [False],
        10: [True, False],
        20: [True, True, True, False, False],
        30: [False],
        50: [False],
    }
    rows = [
        call(f"{slot} {n}", ended_at=at(slot), sla_met=met)
        for slot in sla_flags
        for n, met in enumerate(sla_flags[slot])
    ]
    episodes_df = service_levels.breach_episodes(calls(*rows))
    assert collect_tuples(
        episodes_df,
        "episode_start",
        "episode_end",
        "slots",
        "calls_count",
        "worst_sla_percent",
    ) == [
        (at(), at(20), 2, 3, 0),
        (at(30), at(40), 1, 1, 0),
        (at(50), at(60), 1, 1, 0),
    ]


def test_adjacent_calls_are_not_concurrent(calls):
    calls_df = calls(
        make_customer_call("", "a", at(-5), at(10)),
        make_customer_call("", "b", at(10), at(20)),
        make_customer_call("", "c", at(15), at(16), queue_id="help"),
    )
    assert collect_tuples(service_levels.peak_concurrency(calls_df)) == [
        (None, at(-60), 1, 1, at(-5)),
        (None, at(), 2, 2, at(15)),
        ("help", at(), 1, 1, at(15)),
        ("sales", at(-60), 1, 1, at(-5)),
        ("sales", at(), 1, 1, at(10)),
    ]


def test_hourly_volume_exactly_five_deviations_above_baseline_is_not_anomalous(calls):
    daily_counts = [1, 1, 1, 6, 7]
    rows = [
        make_customer_call("", f"{day} {n}", at(day * DAY))
        for day, count in enumerate(daily_counts)
        for n in range(count)
    ]
    assert collect_tuples(service_levels.volume_anomalies(calls(*rows))) == [
        ("sales", at(4 * DAY), 7, 1, 0, 6, 0)
    ]


def test_duplicate_report_counts_deliveries_events_and_versions_separately(
    calls, events
):
    duplicates = [
        make_event(1, "a"),
        make_event(1, "a"),
        make_event(2, "a"),
        make_event(3, "a", arrived_at=at(5), ivr_path=""),
    ]
    report_df = audits.duplicate_calls(
        events(*duplicates, make_event(4, "stored"), make_event(5, "once")),
        calls(call("stored")),
    )
    assert collect_tuples(report_df) == [
        ("a", 4, 3, 2, 1, at(), at(5), False),
        ("stored", 1, 1, 1, 4, at(), at(), True),
    ]


def test_reconciliation_assigns_each_delivered_row_one_outcome(calls, events, known):
    events_df = events(
        make_event(1, "a"),
        make_event(1, "a"),
        make_event(2, "a"),
        make_event(3, "stored"),
        make_event(4, status="lost"),
    )
    assert collect_tuples(
        audits.reconcile_events(events_df, calls(call("stored")), *known)
    ) == [(TODAY, "sales", 5, 1, 1, 1, 1, 1)]


def test_each_consistency_violation_is_detected_independently(calls):
    unanswered = {
        "status": "abandoned",
        "agent_id": None,
        "answered_at": None,
        "sla_met": False,
    }
    unanswered |= {
        "wait_seconds": 100,
        "talk_seconds": 0,
        "wrap_up_seconds": 0,
        "disconnect_reason": "timeout",
    }

    def make_wait_fields(seconds):
        return {
            "wait_seconds": seconds,
            "talk_seconds": 90 - seconds,
            "answered_at": at(seconds=seconds - 100),
        }

    valid_cases = [
        make_wait_fields(20),
        make_wait_fields(21) | {"sla_met": False},
        {"hold_seconds": 9, "ivr_path": "1"},
        unanswered,
    ]
    invalid_cases = [
        ("sla_flag", make_wait_fields(21)),
        ("sla_flag", {"sla_met": False}),
        ("duration", {"ended_at": at(micros=1)}),
        ("answer_time", {"answered_at": None}),
        ("answer_time", unanswered | {"answered_at": at()}),
        ("unanswered_work", unanswered | {"agent_id": "ann"}),
        ("unanswered_work", unanswered | {"hold_seconds": 1}),
        ("misplaced_field", unanswered | {"customer_rating": 3}),
        ("misplaced_field", unanswered | {"sentiment_score": 0.0}),
        ("misplaced_field", {"transfer_count": 1}),
        ("misplaced_field", {"call_type": "outbound", "ivr_path": "1"}),
        ("disconnect_reason", {"disconnect_reason": "timeout"}),
        ("disconnect_reason", {"disconnect_reason": None}),
    ]
    rows = [
        call(f"{n:02d}", **overrides)
        for n, overrides in enumerate(
            [*(fields for _, fields in invalid_cases), *valid_cases]
        )
    ]
    violations = collect_tuples(
        audits.inconsistent_calls(calls(*rows)), "call_id", "rule"
    )
    assert violations == [
        (f"{n:02d}", rule) for n, (rule, _) in enumerate(invalid_cases)
    ]


def test_live_metrics_count_duplicates_on_arrival_while_history_deduplicates(
    events, known
):
    invalid_event = make_event(3, status="abandoned", sla_met=False, queue="?")
    events_df = events(
        make_event(1, "a"), make_event(2, "a", arrived_at=at(5)), invalid_event
    )
    assert collect_tuples(audits.live_versus_history(events_df, *known)) == [
        (at(), 2, 1, 50, 100, 50, 0, -50),
        (at(5), 1, 0, 100, 0, 0, 0, 100),
    ]


def test_arrival_lag_equal_to_window_does_not_exceed_it(events):
    lags = [-1, 120, 121, 600, 601]
    rows = [make_event(n, arrived_at=at(seconds=lag)) for n, lag in enumerate(lags)]
    assert collect_tuples(audits.arrival_lags(events(*rows, rows[0]))) == [
        (TODAY, "sales", 5, 1, 3, 1, 121, 601, 601)
    ]
