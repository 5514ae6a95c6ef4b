"""Tests comparing event-time deduplication with a sequential reference and checking what it materializes."""

import random

from rillway.functions.times import SECOND
from rillway.plans.lineage import materialize
from rillway.streaming import repeats
from tests.comparing import assert_rows_equal, utc
from tests.sessions import make_arrow_table, table
from tests.waves import cut, run_with_crash, append_final_heartbeat

OFFER_SCHEMA = "key long, time timestamp, arrival_time timestamp"
DURATION, DELAY = 50 * SECOND, 10 * SECOND


def deduplicate_offers(offers):
    return repeats.deduplicate_by_event_time(offers, ["key"], "time", DURATION, DELAY)


def deduplicate_sequentially(offers):
    timestamped_offers = [offer for offer in offers if offer[1]]
    deduplicated = []
    last_emitted = {}
    for key, event_time, arrival_time in sorted(
        timestamped_offers, key=lambda offer: (offer[2], offer[1])
    ):
        if key in last_emitted:
            seen_event_times = [
                other_time
                for _, other_time, other_arrival in timestamped_offers
                if other_arrival < arrival_time
            ]
            if (
                arrival_time == last_emitted[key][1]
                or max(seen_event_times) - DELAY < last_emitted[key][0] + DURATION
            ):
                continue
        last_emitted[key] = event_time, arrival_time
        deduplicated.append((key, event_time, arrival_time))
    return deduplicated


def test_handles_null_keys_null_event_times_duplicates_and_late_rows(
    spark, tmp_path, either_plan
):
    rng, offers = random.Random(0), []
    for _ in range(150):
        arrival_seconds = rng.randrange(-120, 300, 5)
        event_time = (
            utc(arrival_seconds - rng.choice([0, 5, 30, 60, 200]))
            if rng.random() < 0.9
            else None
        )
        offers += [
            (rng.choice([None, 0, rng.randrange(30)]), event_time, utc(arrival_seconds))
        ] * rng.choice([1, 2])
    batches = cut(append_final_heartbeat(make_arrow_table(OFFER_SCHEMA, offers)), 2)
    result = run_with_crash(
        spark,
        tmp_path,
        lambda stream, output: deduplicate_offers(stream).publish(output),
        batches,
    )
    assert_rows_equal(result, deduplicate_sequentially(offers))


def test_watermarks_are_not_materialized_for_duplicates_that_cannot_be_emitted(
    spark, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        repeats,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    offers = [(n % 2, utc(n / 100), utc(n)) for n in range(300)]
    assert_rows_equal(
        deduplicate_offers(table(spark, OFFER_SCHEMA, offers)).compute(), offers[:2]
    )
    assert max(df.count() for df in materialized_dfs if "_met" in df.columns) == 2
