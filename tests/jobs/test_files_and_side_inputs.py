"""Tests for jobs with file-based inputs: side inputs, monitored directories and text files."""

import pytest
from rillway.jobs.auctions.enrichment import (
    with_sessions_and_side_values,
    with_side_values,
)
from rillway.jobs.flights.delays import ingest_flights
from rillway.jobs.text.counting import deduplicate_lines
from rillway.sources.text import read_lines, write_lines
from rillway.streaming.output import StreamOutput
from tests.comparing import assert_rows_equal, utc
from tests.sessions import make_arrow_table, table
from tests.waves import run_with_crash

BID_SCHEMA = "auction long, bidder long, price long, date_time timestamp"
BID_BATCHES = [
    [(1, 13, 1, utc(0)), (1, 13, 2, utc(400)), (1, -7, 3, utc(0))],
    [(1, 13, 4, utc(200)), (1, 5, 5, utc(0))],
]


@pytest.fixture
def enriched(spark, tmp_path):
    (tmp_path / "side.txt").write_text("3,three, with a comma\n4,four\n")

    def run_job(job):
        def start_stream(bids, output):
            return job(bids, f"{tmp_path}/side.txt", side_keys=10).publish(output)

        return run_with_crash(
            spark,
            tmp_path,
            start_stream,
            [make_arrow_table(BID_SCHEMA, batch) for batch in BID_BATCHES],
        )

    return run_job


def test_bids_are_enriched_with_side_value_or_null(enriched):
    expected = [*[(price, "three, with a comma") for price in (1, 2, 3, 4)], (5, None)]
    assert_rows_equal(
        enriched(with_side_values).select("price", "side_value"), expected
    )


def test_late_bid_updates_session_bounds_of_earlier_bids(enriched):
    result = enriched(with_sessions_and_side_values).select(
        "price", "session_start", "session_end"
    )
    assert_rows_equal(
        result,
        [
            (price, utc(0), utc(700 if price in (1, 2, 4) else 300))
            for price in range(1, 6)
        ],
    )


def test_files_are_ingested_once_and_partitioned_by_airline(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    file_contents = [
        '{"airline": "A/B"}\n{"airline": ""}\n',
        '{"airline": "A/B"}\n{"airline": null}\n{"airline": "C"}\n',
    ]
    for index, content in enumerate(file_contents):
        (tmp_path / "inbox" / f"{index}.json").write_text(content)
        result = ingest_flights(
            spark, f"{tmp_path}/inbox", StreamOutput(f"{tmp_path}/out")
        ).wait()
    expected = [
        ("A/B", "A/B"),
        ("A/B", "A/B"),
        ("C", "C"),
        ("", "unknown"),
        (None, "unknown"),
    ]
    assert_rows_equal(result.select("airline", "destination"), expected)
    assert len(list((tmp_path / "out" / "results").glob("destination=*"))) == 3


def test_deduplicate_lines_matches_exactly_and_is_idempotent(spark, tmp_path):
    (tmp_path / "lines.txt").write_bytes("abc\r\n﻿abc\rAbc\n\nabc \n\nabc".encode())
    expected = [("abc",), ("﻿abc",), ("Abc",), ("",), ("abc ",)]
    assert_rows_equal(
        deduplicate_lines(spark, f"{tmp_path}/lines.txt", f"{tmp_path}/once"), expected
    )
    assert_rows_equal(
        deduplicate_lines(spark, f"{tmp_path}/once", f"{tmp_path}/twice"), expected
    )


def test_first_line_preserves_leading_bom_character(spark, tmp_path):
    lines = [("﻿abc",), ("﻿",), ("﻿﻿x",)]
    write_lines(
        table(spark, "line string", lines).repartition(2), "line", f"{tmp_path}/out"
    )
    assert_rows_equal(read_lines(spark, f"{tmp_path}/out"), lines)
