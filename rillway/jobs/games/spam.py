"""Detect spammers: users whose score in a window exceeds a multiple of that window's mean user score."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.numbers import exceeds_mean
from rillway.functions.times import HOUR
from rillway.jobs.games.log import parse_scores
from rillway.operators.windows import fixed_windows
from rillway.plans.sizing import repartition_for_runtime_stats
from rillway.streaming.feeds import Stream
from rillway.streaming.flows import Flow
from rillway.streaming.revisions import RevisionFlow, RevisionScope

# Users who score above this multiple of the mean are flagged as spammers.
SPAM_FACTOR = 2.5


def spam_users(
    log: DataFrame, size: timedelta = HOUR, factor: float = SPAM_FACTOR
) -> DataFrame:
    """Return each window's spammers, with their total score and the window's mean score."""
    return _find_spammers(_windowed_scores(log, size), factor)


def clean_team_scores(
    log: Stream, size: timedelta = HOUR, factor: float = SPAM_FACTOR
) -> Flow:
    """Compute team scores per window, excluding that window's spammers. A late event recomputes its whole window."""

    def sum_non_spam_scores(scores: DataFrame) -> DataFrame:
        non_spam_scores = scores.join(
            _find_spammers(scores, factor), ["window_start", "user_name"], "left_anti"
        )
        return non_spam_scores.groupBy("window_start", "team").agg(
            F.sum("score").alias("total_score")
        )

    return RevisionFlow(
        _windowed_scores(log, size),
        report=sum_non_spam_scores,
        scope=RevisionScope(["window_start"]),
        keys=["window_start", "user_name", "team"],
        merge={"score": "sum(score)"},
    )


def _windowed_scores(log: DataFrame, size: timedelta) -> DataFrame:
    scores = parse_scores(log.select("line"))
    return scores.select(
        fixed_windows(size).start("event_time").alias("window_start"),
        "user_name",
        "team",
        "score",
    )


def _find_spammers(scores: DataFrame, factor: float) -> DataFrame:
    user_totals = scores.groupBy("window_start", "user_name").agg(
        F.sum("score").alias("total_score")
    )
    window_totals = user_totals.groupBy("window_start").agg(
        F.sum("total_score").alias("all_scores"), F.count("*").alias("users")
    )
    joined = user_totals.join(
        repartition_for_runtime_stats(window_totals), "window_start"
    )
    spammers = joined.filter(exceeds_mean("total_score", "all_scores", "users", factor))
    return spammers.selectExpr(
        "window_start", "user_name", "total_score", "all_scores / users AS mean_score"
    )
