"""Tests for store constraints, restoring from a corrupted backup and auditing metric runs, using handwritten data."""

import pytest

from ringmeter.functions.measures import OVERALL_KPIS, QUEUE_KPIS
from ringmeter.jobs import restore
from ringmeter.plans import integrity, run_history
from ringmeter.schemas import RESTORED_TABLES
from ringmeter.sources.store import Store
from ringmeter.sources.table import Table
from tests.compare import collect_tuples
from tests.rows import make_agent, at, call, make_df, make_metric, make_queue

VALID_ROW_FACTORIES = {
    "queues": lambda n: make_queue(f"q{n}"),
    "agents": lambda n: make_agent(f"a{n}"),
    "calls": lambda n: call(f"c{n}", agent_id="a0", queue_id="q0"),
    "global_metrics": lambda n: make_metric(n, "calls_count", 1),
}
OUT_OF_DOMAIN_VALUES = {
    "call_type": "fax",
    "status": "Completed",
    "customer_rating": 6,
    "sentiment_score": float("nan"),
}


def test_detects_a_violation_of_every_constraint(spark):
    tables = {}
    for name, constraints in integrity.CONSTRAINTS.items():
        overrides = [{}, {}, *({column: None} for column in constraints.required)]
        overrides += [
            {column: VALID_ROW_FACTORIES[name](1)[column]}
            for column in constraints.unique
        ]
        overrides += [
            {column: "𝄞" * (limit + 1)} for column, limit in constraints.lengths.items()
        ]
        overrides += [
            {column: OUT_OF_DOMAIN_VALUES[column]} for column in constraints.values
        ]
        overrides += [{column: ""} for column in constraints.references]
        tables[name] = make_df(
            spark,
            name,
            [
                VALID_ROW_FACTORIES[name](n) | override
                for n, override in enumerate(overrides)
            ],
        )

    report = collect_tuples(
        integrity.violations(tables), "table_name", "column_name", "rule", "violations"
    )
    assert len(report) == 59
    # A uniqueness violation counts both rows, and an overlong call_type or status also fails the allowed-values check.
    for _, column, rule, count in report:
        assert count == 1 + (
            rule == "unique" or (rule == "value" and column in ("call_type", "status"))
        )


@pytest.fixture
def copies(spark):
    tables = {
        "queues": [
            make_queue("sales", priority=None),
            make_queue("sales"),
            make_queue("sales"),
            make_queue("bad", queue_name=None),
        ],
        "agents": [
            make_agent("ann"),
            make_agent("ann", email="spare@example.test"),
            make_agent("bea", email="spare@example.test"),
            make_agent("cy", email="ann@example.test"),
        ],
        "calls": [
            call("", agent_id="cy"),
            call(""),
            call(""),
            call("a", queue_id="bad"),
            call("b", agent_id=None),
        ],
        "global_metrics": [
            make_metric(1, "x" * 51, 1, queue_id="gone"),
            make_metric(1, "x" * 50, 1),
        ],
    }
    with_row_ids = {
        name: [row | {"row_id": n} for n, row in enumerate(rows)]
        for name, rows in tables.items()
    }
    return {
        name: make_df(spark, RESTORED_TABLES[name], rows)
        for name, rows in with_row_ids.items()
    }


def test_interrupted_restore_loads_first_valid_row_per_key_on_retry(
    spark, copies, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    original_publish = Table._publish

    def fail_on_calls_table(table, *args):
        if table.path == f"{tmp_path}/calls":
            raise RuntimeError("stopped on purpose")
        original_publish(table, *args)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(Table, "_publish", fail_on_calls_table)
        restore.restore(store, copies)

    outcomes = collect_tuples(restore.restore(store, copies))
    assert {
        name: [row[2] for row in outcomes if row[0] == name] for name in copies
    } == {
        "queues": ["invalid", "loaded", "duplicate_key", "invalid"],
        "agents": ["loaded", "duplicate_key", "loaded", "duplicate_email"],
        "calls": ["orphan", "loaded", "duplicate_key", "orphan", "loaded"],
        "global_metrics": ["invalid", "loaded"],
    }
    assert collect_tuples(store.table("calls").read()) == collect_tuples(
        copies["calls"].filter("row_id IN (1, 4)").drop("row_id")
    )
    assert collect_tuples(
        restore.rejected_rows_table(store, "agents").read(), "row_id", "agent_id"
    ) == [(1, "ann"), (3, "cy")]
    assert (
        integrity.violations({name: store.table(name).read() for name in copies})
        .filter("violations > 0")
        .isEmpty()
    )


def test_restore_rejects_non_empty_store(store, copies):
    with pytest.raises(ValueError, match="empty store"):
        restore.restore(store, copies)


def test_audit_detects_each_kind_of_invalid_run(spark):
    metric_keys = [
        *((None, name) for name in OVERALL_KPIS),
        *(("sales", name) for name in QUEUE_KPIS),
    ]
    valid_run = {
        (window, *metric_key): [1]
        for window in ("2m", "10m")
        for metric_key in metric_keys
    }
    valid_run |= {
        ("10m", None, "status_completed"): [1],
        ("10m", None, "agent_calls_ann"): [1],
    }
    invalid_cases = [
        ("2m", ["missing_window"], {key: [] for key in valid_run if key[0] == "2m"}),
        ("2m", ["missing_kpi"], {("2m", None, "fcr_rate"): []}),
        ("2m", ["missing_queue_kpi"], {("2m", "sales", "sla_percent"): []}),
        ("10m", ["missing_agents"], {("10m", None, "agent_calls_ann"): []}),
        ("2m", ["unknown_name"], {("2m", None, "status_abandoned"): [1]}),
        ("1h", ["missing_kpi", "unknown_window"], {("1h", None, "fcr_rate"): [1]}),
        ("2m", ["repeated_name"], {("2m", None, "fcr_rate"): [1, 1]}),
        ("2m", ["queues_differ"], {("2m", "sales", name): [] for name in QUEUE_KPIS}),
        ("10m", ["statuses_differ"], {("10m", None, "status_abandoned"): [1]}),
        ("10m", ["agents_exceed_handled"], {("10m", None, "agent_calls_ann"): [2]}),
    ]
    rows = [
        make_metric(
            0,
            name,
            value,
            time_window=window,
            queue_id=queue_id,
            calculated_at=at(minute),
        )
        for minute, overrides in enumerate(
            [*(case_overrides for _, _, case_overrides in invalid_cases), {}]
        )
        for (window, queue_id, name), values in (valid_run | overrides).items()
        for value in values
    ]
    findings_df = run_history.audit_runs(make_df(spark, "global_metrics", rows)).filter(
        "size(findings) > 0"
    )
    expected = [
        (at(minute), window, findings)
        for minute, (window, findings, _) in enumerate(invalid_cases)
    ]
    assert (
        collect_tuples(findings_df, "calculated_at", "time_window", "findings")
        == expected
    )
