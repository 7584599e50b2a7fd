"""Service orchestration: run the pipeline once from requests to metrics, or run all services concurrently."""

import logging
import time
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ringmeter.functions import clock
from ringmeter.jobs import analyser, dashboard
from ringmeter.settings import DEFAULT_LIVE, DEFAULT_RUNS, LiveSettings, RunSettings
from ringmeter.sources.store import Store
from ringmeter.sources.topic import Topic
from ringmeter.streaming import history, intake, live, runner

log = logging.getLogger(__name__)

_APPENDS_PER_TICK = 12


@dataclass(frozen=True)
class Deployment:
    """A pipeline deployment: the request stream, topic, store and checkpoint directory.

    The live snapshot and dashboard documents are written under the store's root.
    """

    requests: DataFrame
    topic: Topic
    store: Store
    checkpoints: str
    runs: RunSettings = DEFAULT_RUNS
    live: LiveSettings = DEFAULT_LIVE

    @property
    def dashboard_folder(self) -> str:
        """Output directory for the dashboard documents and live snapshots."""
        return f"{self.store.root}/dashboard"

    def catch_up(self) -> DataFrame:
        """Publish the pending requests, ingest their calls, then compute and return one metric run.

        Each stage checkpoints its progress, so this is safe to call again after an interruption.
        """
        self._start_intake(None).awaitTermination()
        self._start_history(None).awaitTermination()
        return self._analyse(None)

    def services(
        self, every: timedelta = clock.SECOND, now: Callable[[], datetime] = clock.now
    ) -> dict[str, Callable[[], StreamingQuery]]:
        """Return each service's start function. Streams trigger at ``every``; metric runs use the run interval.

        Only the metric runs read the history, so it is written a few times per run interval, in larger files.
        """
        refresh_dashboard = partial(
            dashboard.refresh_all, self.store, self.dashboard_folder, published={}
        )
        return {
            "intake": lambda: self._start_intake(every),
            "history": lambda: self._start_history(
                max(every, self.runs.beat / _APPENDS_PER_TICK)
            ),
            "live": lambda: self._start_live(every, now),
            "analyser": lambda: self._on_each_beat(
                "analyser", lambda: self._analyse(now())
            ),
            "dashboard": lambda: self._on_each_beat("dashboard", refresh_dashboard),
        }

    def _start_intake(self, every: timedelta | None) -> StreamingQuery:
        checkpoint = f"{self.checkpoints}/intake"
        return intake.start_publishing(
            self.requests, self.topic, self.store, checkpoint, every
        )

    def _start_history(self, every: timedelta | None) -> StreamingQuery:
        return history.start_ingest(
            self.topic.stream(), self.store, f"{self.checkpoints}/history", every
        )

    def _start_live(
        self, every: timedelta, now: Callable[[], datetime]
    ) -> StreamingQuery:
        messages = self.topic.stream()
        checkpoint = f"{self.checkpoints}/live"
        return live.start_snapshot(
            messages, self.dashboard_folder, checkpoint, self.live, every, now
        )

    def _analyse(self, as_of: datetime | None) -> DataFrame:
        return analyser.run_once(self.store, as_of, self.runs)

    def _on_each_beat(self, name: str, job: Callable[[], object]) -> StreamingQuery:
        heartbeat_df = runner.create_heartbeat_stream(self.store.spark)
        return runner.start(
            heartbeat_df,
            lambda batch_df, txn_id: job(),
            f"{self.checkpoints}/{name}",
            self.runs.beat,
        )


class DrainCondition:
    """Stop condition for ``supervise_services``: true once every service has processed the pending requests."""

    def __init__(self) -> None:
        self._stored_at: datetime | None = None

    def __call__(self, queries: Mapping[str, StreamingQuery]) -> bool:
        if self._stored_at is None:
            try:
                queries["intake"].processAllAvailable()
                queries["history"].processAllAvailable()
            except StreamingQueryException:
                return False
            self._stored_at = clock.now()
        analysed_at = _get_next_batch_end_time(queries["analyser"], self._stored_at)
        refreshed_at = analysed_at and _get_next_batch_end_time(
            queries["dashboard"], analysed_at
        )
        return bool(
            refreshed_at and _get_next_batch_end_time(queries["live"], self._stored_at)
        )


def _get_next_batch_end_time(query: StreamingQuery, since: datetime) -> datetime | None:
    """Return the end time of the first micro-batch started at or after ``since``, or None if none has finished."""
    for progress in query.recentProgress:
        started_at = datetime.fromisoformat(progress.timestamp)
        if started_at >= since and "addBatch" in progress.durationMs:
            return started_at + timedelta(milliseconds=progress.batchDuration)
    return None


def supervise_services(
    services: Mapping[str, Callable[[], StreamingQuery]],
    until: Callable[[Mapping[str, StreamingQuery]], bool] = lambda queries: False,
    pause: timedelta = timedelta(seconds=5),
    max_restarts: int | None = None,
) -> Counter[str]:
    """Run the services until ``until`` is true for their queries, and return the restart count per service.

    A service that fails, or fails to start, is restarted after ``pause`` while the others keep running.
    Its error is re-raised once it has exhausted ``max_restarts``.
    """
    queries: dict[str, StreamingQuery] = {}
    next_attempt_at = dict.fromkeys(services, time.monotonic())
    restarts: Counter[str] = Counter()
    try:
        while queries.keys() != services.keys() or not until(queries):
            for name, start_service in services.items():
                try:
                    if (
                        name not in queries
                        and time.monotonic() >= next_attempt_at[name]
                    ):
                        queries[name] = start_service()
                    elif name in queries and not queries[name].isActive:
                        raise queries.pop(name).exception() or RuntimeError(
                            f"{name} has stopped"
                        )
                except Exception:
                    if restarts[name] == max_restarts:
                        raise
                    log.exception("%s failed and will be restarted in %s", name, pause)
                    restarts[name] += 1
                    next_attempt_at[name] = time.monotonic() + pause.total_seconds()
            time.sleep(0.2)
    finally:
        for query in queries.values():
            query.stop()
    return restarts
