"""Job progress per micro-batch: monotonic clocks, and counters that count each batch exactly once."""

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillway.functions.columns import named
from rillway.functions.times import EPOCH, micros
from rillway.sources.filesystem import FileSystem
from rillway.streaming.feeds import END_OF_STREAM
from rillway.streaming.output import StreamOutput

# Sentinel in microseconds: later than any real timestamp, but small enough to add durations to without overflow.
FAR_FUTURE = 1 << 61


@dataclass(frozen=True)
class Progress:
    """The latest timestamp of each input in microseconds, and the job's counters."""

    clocks: dict[str, int] = field(default_factory=dict)
    counters: dict[str, int] = field(default_factory=dict)

    @property
    def now(self) -> int:
        """The minimum clock across inputs: ``-FAR_FUTURE`` before any row, and ``FAR_FUTURE`` once all have ended."""
        min_clock = min(self.clocks.values(), default=-FAR_FUTURE)
        return FAR_FUTURE if min_clock >= micros(END_OF_STREAM - EPOCH) else min_clock

    @property
    def time(self) -> Column:
        return F.timestamp_micros(F.lit(self.now))


class ProgressLog:
    """Persists clocks and counters across restarts, as one small JSON file per batch in the job's output."""

    def __init__(self, spark: SparkSession, output: StreamOutput) -> None:
        self._files = FileSystem(spark, output.folder)
        self._folder = output.path("progress")

    def after(self, batch_id: int) -> Progress:
        return (
            Progress(**json.loads(self._files.read_text(self._path(batch_id))))
            if batch_id >= 0
            else Progress()
        )

    def advance(
        self,
        batch_id: int,
        batch_df: DataFrame,
        clocks: Mapping[str, Column],
        counters: Mapping[str, Column] | None = None,
    ) -> Progress:
        """Advance each clock to its maximum in ``batch_df`` and increment the counters, in a single pass."""
        if not self._files.exists(self._path(batch_id)):
            previous, counters = self.after(batch_id - 1), counters or {}
            max_exprs = {
                name: F.coalesce(F.unix_micros(F.max(time)), F.lit(-FAR_FUTURE))
                for name, time in clocks.items()
            }
            sum_exprs = {
                name: F.coalesce(F.sum(amount.cast("long")), F.lit(0))
                for name, amount in counters.items()
            }
            max_times, increments = batch_df.agg(
                F.struct(*named(**max_exprs)), F.struct(*named(**sum_exprs))
            ).first()
            progress = Progress(
                {
                    name: max(max_times[name], previous.clocks.get(name, -FAR_FUTURE))
                    for name in clocks
                },
                {
                    name: increments[name] + previous.counters.get(name, 0)
                    for name in counters
                },
            )
            self._files.create_text(self._path(batch_id), json.dumps(asdict(progress)))
        return self.after(batch_id)

    def counters(self) -> Counter:
        """Return the counters as of the latest batch."""
        latest_paths = self._files.glob(f"{self._folder}/*.json")[-1:]
        return Counter(
            *[
                json.loads(self._files.read_text(path))["counters"]
                for path in latest_paths
            ]
        )

    def _path(self, batch_id: int) -> str:
        return f"{self._folder}/{batch_id:012d}.json"
