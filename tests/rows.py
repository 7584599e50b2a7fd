"""Factories for test rows and small tables. All numbers, names and addresses in the tests are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ringmeter.schemas import EVENT_FIELDS, INPUT_TABLES

NOON = datetime(2025, 3, 8, 12, tzinfo=UTC)


def at(minutes=0, seconds=0, micros=0):
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, seconds=seconds, microseconds=micros)


def call(call_id, **changes):
    """Build a valid, completed call that ends at noon."""
    return {
        "call_id": call_id,
        "agent_id": "ann",
        "customer_phone": "+0 1",
        "queue_id": "sales",
        "call_type": "inbound",
        "started_at": at(seconds=-100),
        "answered_at": at(seconds=-90),
        "ended_at": at(),
        "status": "completed",
        "disconnect_reason": "agent_hangup",
        "wait_seconds": 10,
        "talk_seconds": 80,
        "hold_seconds": 0,
        "wrap_up_seconds": 10,
        "transfer_count": 0,
        "is_first_call_resolution": False,
        "sla_met": True,
        "created_at": at(),
    } | changes


def make_event(event_id, call_id=None, **changes):
    """Build a valid event that arrives at noon."""
    fields = call(f"c{event_id}" if call_id is None else call_id)
    event_fields = {
        "event_id": event_id,
        "queue": fields.pop("queue_id"),
        "arrived_at": fields.pop("created_at"),
    }
    return fields | event_fields | changes


def make_agent(agent_id, **changes):
    """Build an active agent assigned to the sales queue."""
    return {
        "agent_id": agent_id,
        "full_name": f"Agent {agent_id}",
        "email": f"{agent_id}@example.test",
        "primary_queue": "sales",
        "skills": [],
        "hire_date": date(2020, 1, 1),
        "is_active": True,
    } | changes


def make_queue(queue_id, **changes):
    """Build an active queue."""
    fields = {"queue_id": queue_id, "queue_name": f"Queue {queue_id}"}
    return (
        fields
        | {"sla_threshold_seconds": 20, "priority": 1, "is_active": True}
        | changes
    )


def make_metric(row_id, name, value, **changes):
    """Build a global metric row for the ten-minute window, calculated at noon."""
    run_fields = {"time_window": "10m", "calculated_at": at()}
    return {"id": row_id, "name": name, "value": float(value)} | run_fields | changes


def make_payload(call_id, **changes):
    """Build the JSON payload of a valid event."""
    fields = make_event(0, call_id, **changes)
    return json.dumps(
        {name: fields.get(name) for name in EVENT_FIELDS}, default=datetime.isoformat
    )


def make_request(request_id, body, **changes):
    """Build a single-event POST request received at noon."""
    fields = {
        "request_id": request_id,
        "received_at": at(),
        "http_method": "POST",
        "endpoint": "/api/events",
    }
    return fields | {"body": body} | changes


def make_feed_row(feed_id, record):
    """Convert an agent or queue record to a feed row in its own load batch."""
    return record | {"feed_id": feed_id, "submitted_at": at(feed_id)}


def make_arrow_table(table_name, rows):
    """Build an Arrow table with an input table's schema; missing columns are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table_name]))


def make_df(spark, table_name, rows):
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def write_file(path, table_name, rows):
    """Write rows of an input table to one Parquet file."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def write_tables(folder, **tables):
    """Write all input tables to ``folder``; omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_file(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
