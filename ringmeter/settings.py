"""Intervals, windows and limits for metric runs and the live snapshot."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

# The trailing windows of a metric run, keyed by the label they are stored under.
WINDOWS = {"2m": timedelta(minutes=2), "10m": timedelta(minutes=10)}


@dataclass(frozen=True)
class RunSettings:
    """The schedule interval (``beat``), retention period and lookback windows of metric runs."""

    beat: timedelta = timedelta(minutes=2)
    retention: timedelta = timedelta(hours=1)
    windows: Mapping[str, timedelta] = field(default_factory=WINDOWS.copy)

    def __post_init__(self) -> None:
        if not self.windows or min(
            self.beat, self.retention, *self.windows.values()
        ) <= timedelta(0):
            raise ValueError(
                "a run needs a positive beat, a positive retention and positive windows"
            )

    @property
    def detail_window(self) -> str:
        """The label of the longest window, the only one with counts per status and agent."""
        return max(self.windows, key=self.windows.get)

    @property
    def reach(self) -> timedelta:
        """The maximum lookback of a run."""
        return self.windows[self.detail_window]


@dataclass(frozen=True)
class LiveSettings:
    """The lookback window (``buffer``), TTL (``expiry``) and agent state settings of the live snapshot.

    An event marks its agent as busy for its talk and wrap-up seconds divided by ``time_divisor``.
    The last ``history`` snapshots are published for the rolling chart.
    """

    buffer: timedelta = timedelta(minutes=5)
    expiry: timedelta = timedelta(seconds=30)
    total_agents: int = 20
    time_divisor: int = 10
    history: int = 60

    def __post_init__(self) -> None:
        if (
            min(self.buffer, self.expiry) <= timedelta(0)
            or min(self.time_divisor, self.history) < 1
        ):
            raise ValueError(
                "the buffer, the expiry, the time divisor and the history must be positive"
            )
        if self.buffer.microseconds:
            raise ValueError("the buffer must last a whole number of seconds")


DEFAULT_RUNS = RunSettings()
DEFAULT_LIVE = LiveSettings()
