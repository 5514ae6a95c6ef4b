"""Row pattern matching over each key's ordered rows, similar to SQL's ``MATCH_RECOGNIZE``.

Conditions and measures are ordinary Spark expressions. NumPy only assigns rows to pattern steps, in two passes: a
backward pass finds the steps from which the pattern can still be completed, and a forward pass selects the matches.
Both carry only a few bits of state between rows, so the chunks of a hot key are matched in parallel and match length
is unbounded.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import accumulate, pairwise
from operator import add, or_
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column, named
from rillway.operators.ordered import add_bounded_window_columns
from rillway.plans.lineage import materialize

_MAX_POSITIONS = 62
_UNMATCHED = -1


@dataclass(frozen=True)
class PatternStep:
    """A step that matches rows satisfying ``condition``, with quantifier ``repeat``. Greedy unless ``reluctant``.

    The condition is a column in this module, and a function of a ``MatchContext`` in ``running_patterns``.
    """

    name: str
    condition: Column | Callable | None = None
    repeat: Literal["1", "?", "*", "+"] = "1"
    reluctant: bool = False


def previous_value(column: str) -> Column:
    """Return ``column`` from the previous row, or null for a key's first row. For use in conditions."""
    return F.col("_previous")[column]


def next_value(column: str) -> Column:
    """Return ``column`` from the next row, or null for a key's last row. For use in conditions."""
    return F.col("_following")[column]


def value_in_step(step: str, value: ColumnOrName) -> Column:
    """Return ``value`` for rows matched by ``step``, and null otherwise. For use in measures."""
    return F.when(F.col("step") == step, as_column(value))


def first(value: ColumnOrName, step: str | None = None) -> Column:
    """Return a measure that takes ``value`` from the first row of the match, or of ``step`` if given."""
    return F.min_by(value, value_in_step(step, "row_no") if step else "row_no")


def last(value: ColumnOrName, step: str | None = None) -> Column:
    """Return a measure that takes ``value`` from the last row of the match, or of ``step`` if given."""
    return F.max_by(value, value_in_step(step, "row_no") if step else "row_no")


def match_pattern(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    pattern: Sequence[PatternStep],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Return one row per match with its keys, ``match_no`` and ``measures`` aggregated over the matched rows."""
    return (
        get_matched_rows(df, keys, order_by, pattern)
        .groupBy(*keys, "match_no")
        .agg(*named(**measures))
    )


def get_matched_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    pattern: Sequence[PatternStep],
) -> DataFrame:
    """Return the matched rows with their ``row_no`` and ``match_no`` (both 1-based per key) and ``step``.

    The earliest-starting match is selected, and the search resumes after its last row. Empty matches are ignored.
    """
    matcher = _PatternMatcher(_positions(pattern))

    def build_adjacent_rows(window: WindowSpec) -> dict[str, Column]:
        def get_row_at(offset: int) -> Column:
            return F.struct(
                *[
                    F.lag(column, -offset).over(window).alias(column)
                    for column in df.columns
                ]
            )

        return {"_previous": get_row_at(-1), "_following": get_row_at(1)}

    conditions = [
        F.lit(True) if step.condition is None else step.condition for step in pattern
    ]
    step_mask = reduce(
        add,
        [
            F.when(condition, 1 << i).otherwise(0)
            for i, condition in enumerate(conditions)
        ],
    )
    initial_state = {
        "_viable": matcher.viable_at_the_end,
        "_position": matcher.idle,
        "_matches": 0,
    }
    inputs = {
        name: F.lit(value).cast("long")
        for name, value in {"_met": step_mask, **initial_state}.items()
    }
    chunks = add_bounded_window_columns(
        df, keys, order_by, build_adjacent_rows, before=1, after=1
    ).transform(
        lambda part_df: part_df.withColumns(inputs).drop("_previous", "_following")
    )
    if chunks.split is not None:
        chunks = replace(chunks, split=materialize(chunks.split))
    labelled_df = (
        chunks.relay(
            matcher.backward_summary,
            "viable array<long>",
            matcher.walk_backward,
            "_viable long",
        )
        .relay(
            matcher.forward_summary,
            "position array<long>, matches array<long>",
            matcher.walk_forward,
            "_position long, _matches long",
        )
        .label(matcher.label, "_step long, match_no long")
    )
    step_name = F.get(
        F.array(*[F.lit(step.name) for step in pattern]), F.col("_step").cast("int")
    ).alias("step")
    return labelled_df.filter(F.col("_step") != _UNMATCHED).select(
        *df.columns, "row_no", "match_no", step_name
    )


class _PatternPosition(NamedTuple):
    step: int
    optional: bool
    loops: bool
    reluctant: bool


def _positions(pattern: Sequence[PatternStep]) -> tuple[_PatternPosition, ...]:
    """Compile the pattern into positions, expanding each ``+`` into one required row followed by a ``*`` loop."""
    positions = []
    for step_index, step in enumerate(pattern):
        if step.repeat not in ("1", "?", "*", "+"):
            raise ValueError(f"step {step.name} has an unknown repeat: {step.repeat!r}")
        if step.repeat in "1+":
            positions.append(_PatternPosition(step_index, False, False, False))
        if step.repeat != "1":
            positions.append(
                _PatternPosition(step_index, True, step.repeat != "?", step.reluctant)
            )
    if not 0 < len(positions) <= _MAX_POSITIONS:
        raise ValueError(
            f"a pattern needs 1 to {_MAX_POSITIONS} steps, where one with '+' counts twice"
        )
    return tuple(positions)


@dataclass(frozen=True)
class _PatternMatcher:
    """A state machine over pattern positions. Sets of steps and of positions are stored as bitmasks.

    A position is viable if the pattern can be completed from it. ``idle``, one past the last position, is the state
    between matches.
    """

    positions: tuple[_PatternPosition, ...]

    @property
    def idle(self) -> int:
        return len(self.positions)

    @property
    def viable_at_the_end(self) -> int:
        """Bitmask of the accepting positions, from which the pattern requires no more rows."""
        required_end = max(
            (
                i + 1
                for i, position in enumerate(self.positions)
                if not position.optional
            ),
            default=0,
        )
        return (2 << self.idle) - (1 << required_end)

    def label(self, chunks: pa.Table, starts: np.ndarray) -> dict[str, pa.Array]:
        slots = _ChunkSlots(
            self.positions,
            chunks,
            starts,
            _first_value_per_chunk(chunks, starts, "_viable"),
        )
        entry_positions = _first_value_per_chunk(chunks, starts, "_position")
        is_match_start, _ = slots.search(entry_positions)
        match_starts = np.flatnonzero(is_match_start)
        entry_points = np.append(slots.firsts, match_starts), np.append(
            entry_positions, np.zeros_like(match_starts)
        )
        step_deltas = np.zeros(len(is_match_start), np.int64)
        for position, (start, end) in zip(
            self.positions, pairwise(slots.follow(*entry_points)[0]), strict=True
        ):
            np.add.at(step_deltas, start, position.step - _UNMATCHED)
            np.subtract.at(step_deltas, end, position.step - _UNMATCHED)
        running_count = np.cumsum(is_match_start)
        offsets = (
            _first_value_per_chunk(chunks, starts, "_matches")
            - (running_count - is_match_start)[slots.firsts]
        )
        match_numbers = running_count + np.repeat(
            offsets, slots.ends - slots.firsts + 1
        )
        columns = {
            "_step": np.cumsum(step_deltas) + _UNMATCHED,
            "match_no": match_numbers,
        }
        return {
            name: pa.array(values[~slots.is_end]) for name, values in columns.items()
        }

    def backward_summary(
        self, chunks: pa.Table, starts: np.ndarray
    ) -> dict[str, pa.Array]:
        """Map each position that may be viable after a chunk to the positions it makes viable at the chunk's start."""
        summaries = [
            _ChunkSlots(self.positions, chunks, starts, 1 << i).viable_first
            for i in range(self.idle + 1)
        ]
        return {"viable": pa.array(np.transpose(summaries).tolist())}

    def walk_backward(self, summaries: pa.Table) -> dict[str, list]:
        def propagate_viable(after: int, summary: list[int]) -> int:
            return reduce(
                or_, (viable for i, viable in enumerate(summary) if after >> i & 1)
            )

        later_summaries = summaries["viable"].to_pylist()[:0:-1]
        return {
            "_viable": list(
                accumulate(
                    later_summaries, propagate_viable, initial=self.viable_at_the_end
                )
            )[::-1]
        }

    def forward_summary(
        self, chunks: pa.Table, starts: np.ndarray
    ) -> dict[str, pa.Array]:
        """Map each entry position of a chunk to its exit position and the number of matches starting in the chunk."""
        slots = _ChunkSlots(
            self.positions,
            chunks,
            starts,
            _first_value_per_chunk(chunks, starts, "_viable"),
        )
        is_start, exits = zip(
            *[slots.search(np.full(len(starts), i)) for i in range(self.idle + 1)],
            strict=True,
        )
        match_counts = np.add.reduceat(
            np.array(is_start, np.int64), slots.firsts, axis=1
        )
        return {
            "position": pa.array(np.transpose(exits).tolist()),
            "matches": pa.array(match_counts.T.tolist()),
        }

    def walk_forward(self, summaries: pa.Table) -> dict[str, list]:
        positions, match_counts = [self.idle], [0]
        for summary in summaries.select(["position", "matches"]).to_pylist()[:-1]:
            match_counts.append(match_counts[-1] + summary["matches"][positions[-1]])
            positions.append(summary["position"][positions[-1]])
        return {"_position": positions, "_matches": match_counts}


class _ChunkSlots:
    """A batch of chunks with one slot per row, plus a sentinel slot after each chunk that represents all later rows.

    The backward pass processes one pattern position at a time, vectorized over all slots. For each position, it maps
    every entry slot to the corresponding exit slot.
    """

    def __init__(
        self,
        positions: Sequence[_PatternPosition],
        chunks: pa.Table,
        starts: np.ndarray,
        after: np.ndarray,
    ) -> None:
        stops = np.append(starts[1:], chunks.num_rows)
        self.firsts = starts + np.arange(len(starts))
        self.ends = stops + np.arange(len(starts))
        self.is_end = np.insert(np.zeros(chunks.num_rows, bool), stops, True)
        self._positions, self._numbers, self._left_at = (
            positions,
            np.arange(len(self.is_end)),
            [],
        )
        step_masks = np.insert(chunks["_met"].to_numpy(), stops, 0)
        viable_after = np.insert(np.zeros(chunks.num_rows, np.int64), stops, after)

        viable = ~self.is_end | (viable_after >> len(positions) & 1 == 1)
        self.viable_first = viable[self.firsts] << len(positions)
        for i, position in reversed(list(enumerate(positions))):
            meets_condition = step_masks >> position.step & 1 == 1
            suffix_viable = viable
            can_skip = np.where(
                self.is_end,
                viable_after >> i & 1 == 1,
                suffix_viable & position.optional,
            )
            if position.loops:
                viable = can_skip[self._next(can_skip | ~meets_condition)]
            can_consume = meets_condition & np.roll(viable, -1)
            viable = can_skip | can_consume
            consumes_row = can_consume & ~(suffix_viable & position.reluctant)
            self._left_at.insert(
                0,
                (
                    self._next(~consumes_row)
                    if position.loops
                    else self._numbers + consumes_row
                ),
            )
            self.viable_first |= viable[self.firsts] << i
        self._can_start = viable

    def follow(
        self, slots: np.ndarray, entry_positions: np.ndarray | int
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Advance matches from ``slots``, starting at ``entry_positions``.

        Return the slot boundaries of each pattern position, and each match's position at the end of its chunk.
        """
        bounds = [slots]
        exit_positions = np.full(len(slots), len(self._positions))
        for i, position in enumerate(self._positions):
            bounds.append(
                np.where(entry_positions <= i, self._left_at[i][bounds[-1]], bounds[-1])
            )
            exit_positions[self.is_end[bounds[-1]] & (bounds[-1] > bounds[-2])] = (
                i if position.loops else i + 1
            )
        return bounds, exit_positions

    def search(self, entry_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the slots that start a match and each chunk's exit position, given ``entry_positions``."""
        (*_, match_ends), exit_positions = self.follow(self._numbers, 0)
        next_start = self._next(
            self.is_end | (self._can_start & (match_ends > self._numbers))
        )
        (*_, resume_slots), chunk_exit_positions = self.follow(
            self.firsts, entry_positions
        )
        # Each match points to the next, so pointer doubling marks a whole chain in O(log n) iterations.
        is_match_start = self.is_end.copy()
        jump = next_start[match_ends]
        reached = next_start[resume_slots]
        while not is_match_start[reached].all():
            is_match_start[reached] = True
            reached, jump = jump[is_match_start], jump[jump]
        is_match_start[self.ends] = False
        trailing_starts = np.flatnonzero(is_match_start & self.is_end[match_ends])
        chunk_exit_positions[self.ends.searchsorted(trailing_starts)] = exit_positions[
            trailing_starts
        ]
        return is_match_start, chunk_exit_positions

    def _next(self, mask: np.ndarray) -> np.ndarray:
        """Return the first index at or after each slot where ``mask`` is true. It must be true at every chunk end."""
        return np.minimum.accumulate(np.where(mask, self._numbers, len(mask))[::-1])[
            ::-1
        ]


def _first_value_per_chunk(
    chunks: pa.Table, starts: np.ndarray, column: str
) -> np.ndarray:
    return chunks[column].take(starts).to_numpy()
