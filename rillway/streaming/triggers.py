"""Triggers that determine when a window emits a pane.

Triggers hold no per-window state. Each window has a ``Progress``, from which the trigger computes its next fire time,
in epoch microseconds, assuming no more rows arrive.

A trigger and its sub-triggers are identified by their pre-order ``index`` in the trigger tree. Which sub-triggers are
active depends only on which have finished, so this is computed once per ``_Stage`` rather than for every row.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import timedelta
from functools import reduce
from itertools import accumulate

from rillway.functions.times import ZERO_DURATION, micros

NOW = -math.inf
NEVER = math.inf

# Computes a trigger's fire time from a window's progress and end time.
_FireTimeRule = Callable[["Progress", float], float]
_TriggerIndices = frozenset[int]


@dataclass(slots=True, eq=False)
class _Stage:
    """A state machine node shared by all windows with the same finished trigger indices, ``done``.

    ``waiting`` holds the rules of the active leaf triggers. ``after`` caches transitions: it maps which of those
    leaves are ready to fire to the next stage and the indices to reset.
    """

    done: _TriggerIndices
    due: _FireTimeRule
    waiting: dict[int, _FireTimeRule]
    after: dict[tuple[bool, ...], tuple["_Stage", list[int]]] = field(
        default_factory=dict
    )


@dataclass(slots=True)
class Progress:
    """Per-window trigger state: the row count and first arrival time at each trigger index since its last reset."""

    rows: list[int]
    since: list[float]
    stage: _Stage

    @property
    def done(self) -> bool:
        return 0 in self.stage.done


class Trigger:
    """Base trigger. Fires once, at the time given by ``_rule``, unless a subclass keeps it active."""

    def __init__(self, *subtriggers: "Trigger") -> None:
        self.parts = subtriggers
        *self._offsets, self._size = accumulate(
            (child._size for child in subtriggers), initial=1
        )
        self._stages: dict[_TriggerIndices, _Stage] = {}

    def until(self, stop_trigger: "Trigger") -> "Trigger":
        """Fire as usual, then one final time when ``stop_trigger``, which observes all rows in the window, is ready."""
        return _Until(self, stop_trigger)

    def start(self) -> Progress:
        return Progress(
            [0] * self._size, [NEVER] * self._size, self._stage(frozenset())
        )

    def restore(self, state_rows: Iterable[tuple]) -> Progress:
        """Deserialize a ``Progress`` from the output of ``flatten_progress``."""
        row_counts, first_arrivals, finished_flags = zip(*state_rows, strict=True)
        stage = self._stage(
            frozenset(
                index for index, is_finished in enumerate(finished_flags) if is_finished
            )
        )
        return Progress(
            list(row_counts),
            [NEVER if time is None else time for time in first_arrivals],
            stage,
        )

    def observe(self, progress: Progress, rows: int, arrival_time: int) -> None:
        for index in progress.stage.waiting:
            progress.rows[index] += rows
            if arrival_time < progress.since[index]:
                progress.since[index] = arrival_time

    def due(self, progress: Progress, window_end: float) -> float:
        return progress.stage.due(progress, window_end)

    def fire(self, progress: Progress, window_end: float, current_time: float) -> None:
        stage = progress.stage
        ready_flags = tuple(
            [
                rule(progress, window_end) <= current_time
                for rule in stage.waiting.values()
            ]
        )
        if ready_flags not in stage.after:
            finished, reset_indices = self._fired(
                0, stage.done, lambda rule: rule(progress, window_end) <= current_time
            )
            stage.after[ready_flags] = self._stage(finished), reset_indices
        progress.stage, reset_indices = stage.after[ready_flags]
        for index in reset_indices:
            progress.rows[index], progress.since[index] = 0, NEVER

    def merge(self, left: Progress, right: Progress) -> Progress:
        """Merge the progress of two session windows. A sub-trigger stays finished only if it finished in both."""
        return self.restore(
            self._merged(0, flatten_progress(left), flatten_progress(right))
        )

    def _merged(self, index: int, left: list[tuple], right: list[tuple]) -> list[tuple]:
        row_counts, first_arrivals, finished_flags = zip(
            left[index], right[index], strict=True
        )
        if finished_flags[0] != finished_flags[1]:
            return (right if finished_flags[0] else left)[index : index + self._size]
        merged = [
            (
                sum(row_counts),
                min(
                    (time for time in first_arrivals if time is not None), default=None
                ),
                finished_flags[0],
            )
        ]
        return merged + [
            row
            for child, child_index in self._placed(index)
            for row in child._merged(child_index, left, right)
        ]

    def _stage(self, finished: _TriggerIndices) -> _Stage:
        if finished not in self._stages:
            self._stages[finished] = _Stage(
                finished,
                _never if 0 in finished else self._rule(0, finished),
                self._waiting(0, finished),
            )
        return self._stages[finished]

    def _placed(self, index: int) -> list[tuple["Trigger", int]]:
        return [
            (child, index + offset)
            for child, offset in zip(self.parts, self._offsets, strict=True)
        ]

    def _running(
        self, index: int, finished: _TriggerIndices
    ) -> list[tuple["Trigger", int]]:
        return [
            (child, child_index)
            for child, child_index in self._placed(index)
            if child_index not in finished
        ]

    def _waiting(
        self, index: int, finished: _TriggerIndices
    ) -> dict[int, _FireTimeRule]:
        leaf_rules = {} if self.parts else {index: self._rule(index, finished)}
        for child, child_index in self._running(index, finished):
            leaf_rules |= child._waiting(child_index, finished)
        return leaf_rules

    def _rule(self, index: int, finished: _TriggerIndices) -> _FireTimeRule:
        return reduce(
            self._together,
            [
                child._rule(child_index, finished)
                for child, child_index in self._running(index, finished)
            ]
            or [_never],
        )

    def _together(self, left: _FireTimeRule, right: _FireTimeRule) -> _FireTimeRule:
        return lambda progress, window_end: min(
            left(progress, window_end), right(progress, window_end)
        )

    def _fired(
        self,
        index: int,
        finished: _TriggerIndices,
        is_ready: Callable[[_FireTimeRule], bool],
    ) -> tuple[_TriggerIndices, list[int]]:
        """Return the trigger indices that are finished after a firing, and the indices to reset."""
        reset_indices = []
        for child, child_index in self._running(index, finished):
            if is_ready(child._rule(child_index, finished)):
                finished, child_reset_indices = child._fired(
                    child_index, finished, is_ready
                )
                reset_indices += child_reset_indices
        return (
            finished | {index} if self._is_finished(index, finished) else finished
        ), reset_indices

    def _is_finished(self, index: int, finished: _TriggerIndices) -> bool:
        return True


class Never(Trigger):
    """Never fires, so the window emits a single pane when it expires."""


class AfterWindowEnd(Trigger):
    """Fires when the watermark reaches the end of the window."""

    def _rule(self, index: int, finished: _TriggerIndices) -> _FireTimeRule:
        return lambda progress, window_end: window_end


class AfterCount(Trigger):
    """Fires when at least ``rows`` rows have arrived."""

    def __init__(self, rows: int) -> None:
        super().__init__()
        self.rows = rows

    def _rule(self, index: int, finished: _TriggerIndices) -> _FireTimeRule:
        return lambda progress, window_end: (
            NOW if progress.rows[index] >= self.rows else NEVER
        )


class AfterDelay(Trigger):
    """Fires ``delay`` after the first row arrives, rounded up to a multiple of ``aligned_to`` if given."""

    def __init__(
        self, delay: timedelta = ZERO_DURATION, aligned_to: timedelta | None = None
    ) -> None:
        super().__init__()
        self.delay = micros(delay)
        self.step = micros(aligned_to) if aligned_to else 1

    def _rule(self, index: int, finished: _TriggerIndices) -> _FireTimeRule:
        if self.step == 1:
            return lambda progress, window_end: progress.since[index] + self.delay
        return lambda progress, window_end: round_up(
            progress.since[index] + self.delay, self.step
        )


class AfterAny(Trigger):
    """Fires when any sub-trigger is ready."""


class AfterAll(Trigger):
    """Fires when all sub-triggers are ready."""

    def _together(self, left: _FireTimeRule, right: _FireTimeRule) -> _FireTimeRule:
        return lambda progress, window_end: max(
            left(progress, window_end), right(progress, window_end)
        )


class AfterEach(Trigger):
    """Runs sub-triggers in sequence, firing whenever the current one fires and advancing when it finishes."""

    def _running(
        self, index: int, finished: _TriggerIndices
    ) -> list[tuple[Trigger, int]]:
        return super()._running(index, finished)[:1]

    def _is_finished(self, index: int, finished: _TriggerIndices) -> bool:
        return not self._running(index, finished)


class Repeat(Trigger):
    """Fires whenever its sub-trigger fires, resetting the sub-trigger each time it finishes."""

    def __init__(self, part: Trigger) -> None:
        super().__init__(part)

    def _fired(
        self,
        index: int,
        finished: _TriggerIndices,
        is_ready: Callable[[_FireTimeRule], bool],
    ) -> tuple[_TriggerIndices, list[int]]:
        finished, reset_indices = super()._fired(index, finished, is_ready)
        if self._running(index, finished):
            return finished, reset_indices
        subtree_indices = range(index, index + self._size)
        return finished.difference(subtree_indices), list(subtree_indices)

    def _is_finished(self, index: int, finished: _TriggerIndices) -> bool:
        return False


class _Until(Trigger):
    def _is_finished(self, index: int, finished: _TriggerIndices) -> bool:
        return any(child_index in finished for _, child_index in self._placed(index))


def at_window_end(early: Trigger | None = None, late: Trigger | None = None) -> Trigger:
    """Build a trigger that fires at the window end, on each ``early`` before it and on each ``late`` after it.

    By default there are no early firings, and every late row causes a firing.
    """
    return AfterEach(
        Repeat(early or Never()).until(AfterWindowEnd()), Repeat(late or AfterCount(1))
    )


def flatten_progress(progress: Progress) -> list[tuple]:
    """Serialize the progress of a trigger and its sub-triggers, in pre-order, as rows for Spark's state store."""
    return [
        (
            progress.rows[index],
            None if first_arrival == NEVER else first_arrival,
            index in progress.stage.done,
        )
        for index, first_arrival in enumerate(progress.since)
    ]


def round_up(time: float, step: int) -> float:
    """Round ``time`` up to the nearest multiple of ``step``."""
    return time if math.isinf(time) else time + -time % step


def _never(progress: Progress, window_end: float) -> float:
    return NEVER
