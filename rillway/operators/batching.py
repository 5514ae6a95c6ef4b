"""Greedy batching of each key's ordered rows by weight limit, time limit or both.

A batch's end depends on its start, so this cannot be expressed as a running sum. Hot keys are still batched in
parallel: each chunk precomputes its final state for every row at which the incoming batch could end, then a short
sequential pass over the chunks selects the outcome that applies.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column
from rillway.functions.times import ZERO_DURATION, micros
from rillway.plans.chunks import split_hot_keys

_INPUT_COLUMNS = ("_weight", "_instant", "_since")
_OUTCOME_COLUMNS = (
    "stop",
    "weight_at_stop",
    "instant_at_stop",
    "opened",
    "open_weight",
    "open_instant",
)


def assign_batch_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    *,
    budget: int | None = None,
    weight: ColumnOrName | None = None,
    wait: timedelta | None = None,
    clock: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Add ``batch_no`` (zero-based per key) and ``opens_batch`` (true for the first row of each batch).

    A row starts a new batch if adding it would take the batch weight over ``budget``, or if its ``clock`` timestamp
    is at least ``wait`` after that of the batch's first row. Weights default to 1 and must be non-null and
    non-negative. ``clock`` must be non-decreasing in ``order``. A row that exceeds the budget gets its own batch.
    If ``since`` is given, ``wait`` is measured from that column of the first row instead; its value must not be
    later than the ``clock`` of any subsequent row.
    """
    if budget is None and wait is None:
        raise ValueError("give a budget, a wait or both")
    if (budget is not None and budget <= 0) or (
        wait is not None and wait <= ZERO_DURATION
    ):
        raise ValueError("the budget and the wait must be positive")
    assigner = _BatchAssigner(budget or 1, micros(wait) if wait else 1)
    helper_columns = {
        "_weight": (
            F.lit(0)
            if budget is None
            else F.lit(1) if weight is None else as_column(weight)
        ),
        "_instant": F.lit(0) if wait is None else F.unix_micros(clock),
        "_since": F.lit(0) if wait is None else F.unix_micros(since or clock),
        "_continued": F.lit(0),
        "_opened": F.lit(0),
    }
    return (
        split_hot_keys(rows, keys, order)
        .transform(
            lambda df: df.withColumns(
                {name: value.cast("long") for name, value in helper_columns.items()}
            )
        )
        .relay(
            assigner.outcomes,
            ", ".join(f"{name} array<long>" for name in _OUTCOME_COLUMNS)
            + ", chunk_rows long, chunk_weight long",
            assigner.follow,
            "_continued long, _opened long",
        )
        .label(assigner.pack, "batch_no long, opens_batch boolean")
        .drop(*helper_columns)
    )


@dataclass(frozen=True)
class _BatchAssigner:
    budget: int
    wait: int

    def pack(self, chunks: pa.Table, starts: np.ndarray) -> dict[str, pa.Array]:
        """Assign batch numbers, given each chunk's count of rows in the incoming batch and count of prior batches."""
        ends = np.append(starts[1:], chunks.num_rows)
        sizes = ends - starts
        inputs = (chunks[name].to_numpy() for name in _INPUT_COLUMNS)
        batch_ends = self._batch_ends(
            *inputs, np.repeat(np.arange(len(starts)), sizes)
        ).tolist()
        is_batch_start = np.zeros(chunks.num_rows, dtype=bool)
        for row_idx, end in zip(
            (starts + chunks["_continued"].to_numpy()[starts]).tolist(),
            ends.tolist(),
            strict=True,
        ):
            while row_idx < end:
                is_batch_start[row_idx] = True
                row_idx = batch_ends[row_idx]
        batch_counts = np.cumsum(is_batch_start)
        offsets = (
            chunks["_opened"].to_numpy()[starts]
            - (batch_counts - is_batch_start)[starts]
        )
        return {
            "batch_no": pa.array(batch_counts - 1 + np.repeat(offsets, sizes)),
            "opens_batch": pa.array(is_batch_start),
        }

    def outcomes(self, chunks: pa.Table, starts: np.ndarray) -> dict[str, pa.Array]:
        weights, *times = (
            np.split(chunks[name].to_numpy(), starts[1:]) for name in _INPUT_COLUMNS
        )
        outcome_columns = zip(*map(self._chunk_outcomes, weights, *times), strict=True)
        return {
            **{
                name: pa.array(values)
                for name, values in zip(_OUTCOME_COLUMNS, outcome_columns, strict=True)
            },
            "chunk_rows": pa.array([len(chunk) for chunk in weights]),
            "chunk_weight": pa.array([chunk.sum() for chunk in weights]),
        }

    def follow(self, outcomes: pa.Table) -> dict[str, list]:
        """Propagate the open batch's state across a key's chunks in order."""
        continued_row_counts, prior_batch_counts = [], []
        batch_count = 0
        open_weight = self.budget + 1
        open_start_time = 0
        for chunk_idx in range(outcomes.num_rows):
            stops, weight, times, *end_states = (
                outcomes[name][chunk_idx].values.to_numpy() for name in _OUTCOME_COLUMNS
            )
            over_limit = np.flatnonzero(
                (open_weight + weight > self.budget)
                | (times - open_start_time >= self.wait)
            )
            prior_batch_counts.append(batch_count)
            if len(over_limit):
                continued_row_counts.append(stops[over_limit[0]])
                new_batch_count, open_weight, open_start_time = (
                    values[over_limit[0]] for values in end_states
                )
                batch_count += new_batch_count
            else:
                continued_row_counts.append(outcomes["chunk_rows"][chunk_idx].as_py())
                open_weight += outcomes["chunk_weight"][chunk_idx].as_py()
        return {"_continued": continued_row_counts, "_opened": prior_batch_counts}

    def _batch_ends(
        self,
        weights: np.ndarray,
        times: np.ndarray,
        since: np.ndarray,
        chunk_ids: np.ndarray,
    ) -> np.ndarray:
        """For each row, return the exclusive end index of a batch starting at that row, bounded by its chunk."""
        cum_weights = np.cumsum(weights)
        sorted_times = np.sort(times)
        ends_by_weight = np.searchsorted(
            cum_weights, cum_weights - weights + self.budget, side="right"
        )
        # Convert timestamps to ranks and offset them by chunk, so all chunks form a single sorted sequence.
        time_ranks, deadline_ranks = (
            chunk_ids * (len(sorted_times) + 1) + sorted_times.searchsorted(ts)
            for ts in (times, since + self.wait)
        )
        return np.maximum(
            np.minimum(ends_by_weight, time_ranks.searchsorted(deadline_ranks)),
            np.arange(1, len(weights) + 1),
        )

    def _chunk_outcomes(
        self, weights: np.ndarray, times: np.ndarray, since: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the batch count and final open batch state for each row that could start the chunk's first batch."""
        indices = np.arange(len(weights))
        cum_weights = np.cumsum(weights)
        ends = self._batch_ends(weights, times, since, np.zeros_like(indices))
        jump_targets = np.where(ends < len(indices), ends, indices)
        jump_counts = (jump_targets != indices).astype(np.int64)
        while jump_counts[jump_targets].any():
            jump_counts = jump_counts + jump_counts[jump_targets]
            jump_targets = jump_targets[jump_targets]
        can_start_batch = (weights > 0) | (np.diff(times, prepend=times[0] - 1) > 0)
        within_limits = (cum_weights <= self.budget) & (times < times[0] + self.wait)
        stops = np.flatnonzero(can_start_batch[: within_limits.sum() + 1])
        last_starts = jump_targets[stops]
        return (
            stops,
            cum_weights[stops],
            times[stops],
            jump_counts[stops] + 1,
            cum_weights[-1] - (cum_weights - weights)[last_starts],
            since[last_starts],
        )
