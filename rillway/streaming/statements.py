"""Run user-supplied SQL directly on a stream, with windowed aggregation or a ``LIMIT`` clause.

Statements are Spark SQL. Windows are written as ``TUMBLE(time, size)``, ``HOP(time, period, size)`` or
``SESSION(time, gap)`` in ``GROUP BY``, with intervals as durations. The same call with a ``_START`` or ``_END`` suffix
returns the window's bounds. Windows follow the library's conventions: rows exactly one gap apart are in different sessions.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.times import shift_time
from rillway.operators.sessions import tag_sessions
from rillway.operators.sql import run_sql
from rillway.operators.windows import assign_windows, sliding_windows
from rillway.streaming.carry import Stepped, MicroBatchContext
from rillway.streaming.feeds import ARRIVAL_COLUMN, ArrivalOrderedStream, Stream
from rillway.streaming.flows import Flow
from rillway.streaming.revisions import RevisionFlow, RevisionScope

_WINDOW_CALL_PATTERN = re.compile(
    r"\b(TUMBLE|HOP|SESSION)(_START|_END)?\s*\(\s*(\w+)\s*,([^()]+)\)", re.IGNORECASE
)
_LIMIT_PATTERN = re.compile(r"\sLIMIT\s+(\d+)\s*;?\s*$", re.IGNORECASE)


def run_windowed_sql(
    stream: Stream, view_name: str, sql: str, keys: Sequence[str] = ()
) -> Flow:
    """Run a windowed aggregation over the stream, exposed as ``view_name``, and update its results when late rows arrive.

    ``keys`` are the statement's other grouping columns, which also partition sessions. The statement must return them
    under their own names, and a tumbling or hopping window's start as ``window_start``. To support any aggregate, the
    raw rows are stored and each batch recomputes the groups it affects, so pass only the columns the statement reads.
    """
    calls = [
        (kind.upper(), time, intervals)
        for kind, _, time, intervals in _WINDOW_CALL_PATTERN.findall(sql)
    ]
    windows = {
        (kind, time, *stream.sparkSession.sql(f"SELECT {intervals}").first())
        for kind, time, intervals in set(calls)
    }
    if len(windows) != 1:
        raise ValueError(
            "the statement has to name exactly one TUMBLE, HOP or SESSION window"
        )
    ((kind, time, *durations),) = windows
    if len(durations) != (2 if kind == "HOP" else 1):
        raise ValueError(
            "HOP takes a period and a size, TUMBLE a size and SESSION a gap"
        )
    rewritten_sql = _WINDOW_CALL_PATTERN.sub(
        lambda call: (
            f"window{call[2].lower()}" if call[2] else "window_start, window_end"
        ),
        sql,
    )

    def run_query(df: DataFrame) -> DataFrame:
        if kind == "SESSION":
            renames = {"session_start": "window_start", "session_end": "window_end"}
            df = tag_sessions(df, keys, time, durations[0]).withColumnsRenamed(renames)
        else:
            df = df.withColumn("window_end", shift_time("window_start", durations[-1]))
        return run_sql(rewritten_sql, {view_name: df})

    if kind != "SESSION":
        # The window end can be derived from its start, so it is neither stored nor included in lookups.
        windowed_df = assign_windows(
            stream, time, sliding_windows(durations[-1], durations[0])
        ).drop("window_end")
        return RevisionFlow(
            windowed_df, run_query, RevisionScope(["window_start", *keys])
        )
    if not keys:
        raise ValueError("sessions need keys")
    return RevisionFlow(stream, run_query, RevisionScope(keys), rereads=True)


def run_sql_with_limit(
    stream: ArrivalOrderedStream,
    view_name: str,
    sql: str,
    tiebreakers: Sequence[str] = (),
) -> Flow:
    """Run a row-wise statement that ends in ``LIMIT n`` and append its first n results over the whole stream.

    The statement must return ``arrival_time`` and the ``tiebreakers`` columns, which define the row order. A row is appended
    only after the clock passes its arrival time, since another with that timestamp might sort first. State holds up to n rows.
    """
    if not (limit_match := _LIMIT_PATTERN.search(sql)):
        raise ValueError("the statement has to end in LIMIT and a number")

    def update_state(context: MicroBatchContext) -> DataFrame:
        results_df = run_sql(
            sql[: limit_match.start()], {view_name: context.rows}
        ).withColumn("_passed", F.lit(False))
        limited_df = (
            context.with_carried(results_df)
            .orderBy(ARRIVAL_COLUMN, *tiebreakers)
            .limit(int(limit_match[1]))
        )
        return limited_df.withColumns(
            {
                "_passed_before": F.col("_passed"),
                "_passed": F.col(ARRIVAL_COLUMN) < context.now,
            }
        )

    def emit(state_df: DataFrame) -> DataFrame:
        return state_df.filter("_passed AND NOT _passed_before").drop(
            "_passed", "_passed_before"
        )

    return Stepped(stream, update_state, emit)
