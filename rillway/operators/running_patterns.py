"""Row pattern matching with conditions on running aggregates of the current match: first, last, count, sum and mean.

Such a condition depends on where the match started, so it can't be precomputed as a single column. Instead, it is a
NumPy expression vectorized over many (start, row) pairs. The steps that each row satisfies are encoded as a bitmask,
and the pattern runs as an ordinary regular expression over the resulting byte string.

Each chunk of a hot key overlaps the next, so that it can complete the matches that start in it. If a match needs more
rows, the search is retried with a larger overlap (``reach``), so matches are never truncated.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, named
from rillway.functions.numbers import floor_divide
from rillway.operators.ordered import add_bounded_window_columns
from rillway.operators.patterns import PatternStep
from rillway.plans.chunks import CHUNK_COLUMN, Chunks
from rillway.plans.lineage import materialize
from rillway.plans.skew import get_split_count

_MAX_STEPS = 8
_INITIAL_LOOKAHEAD = 32
_STARTS_PER_BATCH = 2048


@dataclass(frozen=True)
class MatchContext:
    """The input to a condition: ``context[column]`` reads the current row; methods aggregate the match's prior rows.

    Columns are NumPy arrays, with numeric nulls represented as NaN. Sums and means ignore nulls. At a match's first
    row, the count and sum are 0, the mean is NaN, and ``first`` and ``last`` both read that row.
    """

    _columns: "_Columns"
    _start: np.ndarray
    _row: np.ndarray

    def __getitem__(self, column: str) -> np.ndarray:
        return self._columns.values(column)[self._row]

    def first(self, column: str) -> np.ndarray:
        return self._columns.values(column)[self._start]

    def last(self, column: str) -> np.ndarray:
        return self._columns.values(column)[np.maximum(self._row - 1, self._start)]

    def count(self) -> np.ndarray:
        return self._row - self._start

    def sum(self, column: str) -> np.ndarray:
        values, _ = self._columns.summands(column)
        return self._total_before(values)

    def mean(self, column: str) -> np.ndarray:
        _, is_not_null = self._columns.summands(column)
        return self.sum(column) / self._total_before(is_not_null)

    def _total_before(self, values: np.ndarray) -> np.ndarray:
        """Return exclusive prefix sums from each match's start, so earlier NaNs or huge values can't corrupt them."""
        running_totals = np.cumsum(values[self._row], axis=1)
        return np.hstack([np.zeros_like(running_totals[:, :1]), running_totals[:, :-1]])


def match_running_pattern(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    pattern: Sequence[PatternStep],
    measures: Mapping[str, Column],
    reach: int = 1024,
) -> DataFrame:
    """Like ``patterns.match_pattern``, but each step's condition is a function from ``MatchContext`` to booleans."""
    if not 0 < len(pattern) <= _MAX_STEPS:
        raise ValueError(
            f"a pattern with running conditions needs 1 to {_MAX_STEPS} steps"
        )
    numbered = add_bounded_window_columns(
        df, keys, order_by, lambda window: {}, before=0
    )
    defaults = {
        "_own": F.lit(True),
        **dict.fromkeys(["_skipped", "_matches", "_cut_short"], F.lit(0).cast("long")),
    }
    chunks = numbered = numbered.transform(
        lambda part_df: part_df.withColumns(defaults)
    )
    if numbered.split is not None:
        numbered = replace(numbered, split=materialize(numbered.split), shuffled=False)
        while (
            not (chunks := _propagate_match_state(numbered, _Search(pattern, reach)))
            .split.filter("_cut_short > 0")
            .isEmpty()
        ):
            reach *= 8
    labelled_df = chunks.label(
        _Search(pattern, reach).label, "step string, match_no long"
    )
    return (
        labelled_df.filter("match_no > 0")
        .groupBy(*keys, "match_no")
        .agg(*named(**measures))
    )


def _propagate_match_state(chunks: Chunks, search: "_Search") -> Chunks:
    """Add overlap rows to each hot-key chunk, along with its counts of already consumed rows and prior matches."""
    chunk_size = F.lit(
        max(chunks.split.count() // get_split_count(chunks.split) + 1, search.reach)
    )
    first_id, owner_id = (
        floor_divide(F.col("row_no") - 1 - lag, chunk_size).cast("int")
        for lag in (search.reach, 0)
    )
    exploded_df = chunks.split.withColumn(
        CHUNK_COLUMN, F.explode(F.sequence(F.greatest(first_id, F.lit(0)), owner_id))
    )
    return replace(
        chunks, split=exploded_df.withColumn("_own", F.col(CHUNK_COLUMN) == owner_id)
    ).relay(
        search.outcomes,
        "overhang array<long>, found array<long>",
        search.follow,
        "_skipped long, _matches long, _cut_short long",
    )


@dataclass(frozen=True)
class _Search:
    pattern: Sequence[PatternStep]
    reach: int

    def label(self, chunks: pa.Table, starts: np.ndarray) -> dict[str, pa.Array]:
        scanner = _PatternScanner(self.pattern, chunks)
        steps, match_ids = np.zeros((2, chunks.num_rows), np.int64)
        skip_counts, prior_matches = (
            chunks[name].to_numpy() for name in ("_skipped", "_matches")
        )
        for start, owned_end, end in _iter_chunk_bounds(chunks, starts):
            row = start + int(skip_counts[start])
            match_id = prior_matches[start]
            while row < owned_end:
                match, _ = scanner.match(row, end)
                if match:
                    match_id += 1
                    match_ids[row : row + match.end()] = match_id
                    for step, (step_start, step_end) in enumerate(match.regs[1:]):
                        steps[row + step_start : row + step_end] = step
                row += match.end() if match else 1
        return {
            "step": pa.array([step.name for step in self.pattern]).take(steps),
            "match_no": pa.array(match_ids),
        }

    def outcomes(self, chunks: pa.Table, starts: np.ndarray) -> dict[str, pa.Array]:
        """Return the overhang and match count for each possible entry row of each chunk.

        The overhang is the number of rows that the last match extends into the next chunk, or -1 if a larger overlap
        could change the result.
        """
        scanner = _PatternScanner(self.pattern, chunks)
        chunk_results = []
        for start, owned_end, end in _iter_chunk_bounds(chunks, starts):
            memo = {
                row: (row - owned_end, 0)
                for row in range(owned_end, owned_end + self.reach + 1)
            }
            for row in range(start, start + self.reach + 1):
                path = []
                while row not in memo:
                    match, can_extend = scanner.match(row, end)
                    if can_extend and end - owned_end == self.reach:
                        memo[row] = (-1, 0)
                    else:
                        path.append((row, match is not None))
                        row += match.end() if match else 1
                overhang, match_count = memo[row]
                for row, matched in reversed(path):
                    match_count += matched
                    memo[row] = (overhang, match_count)
            chunk_results.append(
                [memo[row] for row in range(start, start + self.reach + 1)]
            )
        overhangs, match_counts = np.array(chunk_results).transpose(2, 0, 1).tolist()
        return {"overhang": pa.array(overhangs), "found": pa.array(match_counts)}

    def follow(self, summaries: pa.Table) -> dict[str, list]:
        skip_counts = [0]
        prior_matches = [0]
        truncated = []
        for chunk in range(summaries.num_rows):
            overhang, match_count = (
                summaries[name][chunk][skip_counts[-1]].as_py()
                for name in ("overhang", "found")
            )
            truncated.append(int(overhang < 0))
            skip_counts.append(max(overhang, 0))
            prior_matches.append(prior_matches[-1] + match_count)
        return {
            "_skipped": skip_counts[:-1],
            "_matches": prior_matches[:-1],
            "_cut_short": truncated,
        }


def _iter_chunk_bounds(
    chunks: pa.Table, starts: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield three offsets per chunk: its start, the end of its own rows, and the end of its overlap rows."""
    owned_counts = np.add.reduceat(
        chunks["_own"].to_numpy(), starts, dtype=np.int64
    ).tolist()
    bounds = pairwise([*starts.tolist(), chunks.num_rows])
    return (
        (start, start + count, end)
        for (start, end), count in zip(bounds, owned_counts, strict=True)
    )


class _Columns:
    """A cache of Arrow table columns, converted to NumPy arrays on first access."""

    def __init__(self, table: pa.Table) -> None:
        self._table = table
        self._values = {}
        self._summands = {}

    def values(self, column: str) -> np.ndarray:
        if column not in self._values:
            self._values[column] = self._table[column].to_numpy()
        return self._values[column]

    def summands(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the column's values with nulls replaced by 0, and a mask of the non-null entries."""
        if column not in self._summands:
            values = self._table[column]
            self._summands[column] = (
                values.fill_null(0).to_numpy(),
                values.is_valid().to_numpy(),
            )
        return self._summands[column]


class _PatternScanner:
    """Matches a pattern from any row of a table, precomputing a short lookahead for each batch of start rows."""

    def __init__(self, pattern: Sequence[PatternStep], table: pa.Table) -> None:
        self._conditions: list[Callable[[MatchContext], np.ndarray] | None] = [
            step.condition for step in pattern
        ]
        self._columns = _Columns(table)
        self._last_row = table.num_rows - 1
        self._block, self._first_looks = -1, b""
        full_regex = prefix_regex = b""
        for step_index, step in reversed(list(enumerate(pattern))):
            masks = re.escape(
                bytes(
                    mask for mask in range(1 << len(pattern)) if mask >> step_index & 1
                )
            )
            step_regex = b"[%s]%s" % (masks, step.repeat.replace("1", "{1}").encode())
            full_regex = b"(%s%s)%s" % (step_regex, b"?" * step.reluctant, full_regex)
            prefix_regex = b"(?:%s%s)?" % (step_regex, prefix_regex)
        self._whole = re.compile(full_regex)
        self._unfinished = re.compile(prefix_regex)

    def match(self, start: int, end: int) -> tuple[re.Match | None, bool]:
        """Match the pattern at ``start``, using the rows ``[start, end)``.

        Return the non-empty match or ``None``, and whether later rows could change that result.
        """
        batch_index, offset = divmod(start, _STARTS_PER_BATCH)
        if batch_index != self._block:
            starts = np.arange(
                start - offset,
                min(start - offset + _STARTS_PER_BATCH, self._last_row + 1),
            )
            self._block, self._first_looks = batch_index, self._masks(
                starts, _INITIAL_LOOKAHEAD
            )
        masks = self._first_looks[
            offset * _INITIAL_LOOKAHEAD : offset * _INITIAL_LOOKAHEAD
            + min(_INITIAL_LOOKAHEAD, end - start)
        ]
        while (can_extend := self._unfinished.fullmatch(masks) is not None) and len(
            masks
        ) < end - start:
            masks = self._masks(np.array([start]), min(4 * len(masks), end - start))
        match = self._whole.match(masks)
        return match if match and match.end() else None, can_extend

    def _masks(self, starts: np.ndarray, length: int) -> bytes:
        """Return a bitmask of the satisfied step conditions for each of the ``length`` rows from each start."""
        row_indices = np.minimum(starts[:, None] + np.arange(length), self._last_row)
        context = MatchContext(self._columns, starts[:, None], row_indices)
        masks = np.zeros(row_indices.shape, np.uint8)
        with np.errstate(divide="ignore", invalid="ignore"):
            for step_index, condition in enumerate(self._conditions):
                masks |= (
                    np.asarray(
                        True if condition is None else condition(context), np.uint8
                    )
                    << step_index
                )
        return masks.tobytes()
