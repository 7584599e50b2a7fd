"""End-to-end tests for the CLI."""

import json

import pytest

from ringmeter.cli import main
from ringmeter.jobs.models import MODELS
from ringmeter.queries.catalogue import QUERIES
from ringmeter.sources.store import Store
from tests.compare import collect_tuples
from tests.rows import (
    make_agent,
    at,
    call,
    make_event,
    make_feed_row,
    make_df,
    make_payload,
    make_queue,
    make_request,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    """Write the input tables and return a CLI runner that expands '@' to ``tmp_path``."""
    write_tables(
        tmp_path / "in",
        agents=[make_agent("ann")],
        queues=[make_queue("sales")],
        calls=[call("stored")],
        agent_feed=[make_feed_row(1, make_agent("bea"))],
        queue_feed=[make_feed_row(1, make_queue("vip"))],
        call_events=[
            make_event(1, agent_id="bea"),
            make_event(2, status="abandoned", sla_met=False),
            make_event(3, arrived_at=at(60)),
        ],
        restored_queues=[make_queue("sales") | {"row_id": row_id} for row_id in (1, 2)],
        intake_requests=[make_request(1, make_payload("sent"))],
    )
    return lambda line: main(line.replace("@", str(tmp_path)).split())


def test_pipeline_runs_from_bootstrap_to_dashboard(spark, run, tmp_path, capsys):
    run("bootstrap --store @/store --load @/in")
    run(
        "intake --input @/in/intake_requests.parquet --topic @/topic --store @/store --checkpoint @/c1"
    )
    run("ingest --topic @/topic --store @/store --checkpoint @/c2 --feed @/feed")
    run("bulk-load --input @/in/call_events.parquet --store @/store")
    run("upsert-agents --input @/in/agent_feed.parquet --store @/store")
    run("insert-queues --input @/in/queue_feed.parquet --store @/store")
    run("replay-quarantine --store @/store")
    run("compact --store @/store")
    run("analyse --store @/store --at 2025-03-08T12:01")
    run("verify --store @/store")
    run("dashboard --store @/store --output @/site")
    top_agents = json.loads((tmp_path / "site" / "top_agents.json").read_text())
    assert [(agent["agent_id"], agent["calls_count"]) for agent in top_agents] == [
        ("ann", 3),
        ("bea", 1),
    ]

    run("query active_queues --data @/store --save @/report --format json")
    assert collect_tuples(spark.read.json(str(tmp_path / "report")), "queue_id") == [
        ("sales",),
        ("vip",),
    ]

    run(
        "schedule --input @/feed --store @/store --table global_metrics=@/runs --checkpoint @/c3 --beat 60"
    )
    override_store = Store(
        spark, str(tmp_path), {"global_metrics": str(tmp_path / "runs")}
    )
    metrics_df = override_store.table("global_metrics").read()
    assert collect_tuples(metrics_df.filter("name = 'agent_calls_ann'"), "value") == [
        (1,)
    ]

    run("republish --store @/store --topic @/copy")
    run("live --topic @/copy --output @/snapshot --checkpoint @/c4 --total-agents 5")
    capsys.readouterr()
    run("snapshot --input @/snapshot")
    assert json.loads(capsys.readouterr().out)["agents_available"] == 4
    run("live-feed --topic @/copy --output @/site --checkpoint @/c5 --history 7")
    assert len(json.loads((tmp_path / "site" / "history.json").read_text())) == 7
    totals = json.loads((tmp_path / "store" / "intake_totals.json").read_text())
    assert (totals["events_received"], totals["events_published"]) == (1, 1)


def test_restore_reports_and_removes_duplicate_keys(spark, run, tmp_path, capsys):
    run("restore --data @/in --store @/store")
    assert "duplicate_key" in capsys.readouterr().out
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "store" / "queues")), "queue_id"
    ) == [("sales",)]


@pytest.mark.parametrize(
    "line",
    [
        "agent-states --input @/in/call_events.parquet --checkpoint @/c",
        "band-alerts --input @/in/call_events.parquet --checkpoint @/c",
        "overdue-callbacks --input @/in/call_events.parquet --checkpoint @/c",
        "closed-intervals --input @/in/call_events.parquet --checkpoint @/c --store @/store",
        "intake-counters --input @/in/intake_requests.parquet --checkpoint @/c",
        "queue-windows --input @/in/calls.parquet --checkpoint @/c",
        "caller-sessions --input @/in/calls.parquet --checkpoint @/c",
        "leaderboards --input @/in/calls.parquet --checkpoint @/c --store @/store",
        "roster-history --input @/in/agent_feed.parquet --store @/store",
        "backfill --store @/store",
        "daily-totals --store @/store",
        "archive --store @/store --day 2025-03-08",
    ],
    ids=lambda line: line.split()[0],
)
def test_command_writes_output_table(spark, run, tmp_path, line):
    for name in ("calls", "agents", "queues"):
        Store(spark, str(tmp_path / "store")).table(name).adopt(
            str(tmp_path / "in" / f"{name}.parquet")
        )
    run(f"{line} --output @/out")
    assert (
        spark.read.parquet(str(tmp_path / "out"), recursiveFileLookup=True).count() > 0
    )


def test_catch_up_reads_one_json_file_per_batch_and_rejects_corrupt_lines(
    run, store, tmp_path
):
    (tmp_path / "log").mkdir()
    for request_id in (1, 2):
        line = json.dumps(
            make_request(request_id, make_payload(f"c{request_id}")), default=str
        )
        # Truncate the last line to simulate a corrupt record.
        (tmp_path / "log" / f"{request_id}.json").write_text(f"{line}\n{line[:5]}")
    path_args = f"--topic @/topic --store {store.root} --checkpoint @/c"
    run(f"catch-up --input @/log --format json --files-per-batch 1 {path_args}")
    assert collect_tuples(store.table("calls").read(), "call_id", "created_at") == [
        ("c1", at()),
        ("c2", at()),
    ]
    refused_table = store.table("refused_requests")
    assert (
        refused_table.version == 2
        and collect_tuples(refused_table.read(), "received_at", "http_status")
        == [(None, 404)] * 2
    )


def test_verify_exits_with_constraint_violations(spark, run, store):
    store.table("calls").append(make_df(spark, "calls", [call("a", agent_id="gone")]))
    with pytest.raises(SystemExit, match="^calls.agent_id: reference in 1 rows$"):
        run(f"verify --store {store.root}")


@pytest.mark.parametrize("model", MODELS)
def test_saved_model_scores_new_calls(spark, run, store, tmp_path, model):
    store.table("calls").append(make_df(spark, "calls", [call("a", customer_rating=4)]))
    path_args = f"--store {store.root} --model-folder @/model"
    run(f"train {model} {path_args}")
    run(f"score {model} {path_args} --input @/in/calls.parquet --save @/scored")
    ((call_id, _, prediction),) = collect_tuples(
        spark.read.parquet(str(tmp_path / "scored"))
    )
    assert call_id == "stored" and prediction > 0


def test_queries_are_listed_with_descriptions(capsys):
    main(["queries"])
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    main(["queries", "top_agents"])
    assert "ties go by id" in capsys.readouterr().out
