"""Tests for the CLI, run in the shared test SparkSession."""

import gzip
import json
import os

import pytest
from pyspark.sql import DataFrame, SparkSession

from rillway.cli import build_parser, main
from rillway.jobs.auctions import queries as auctions
from rillway.jobs.commands import COMMANDS
from rillway.jobs.games.queries import SCORE_EVENTS_SQL, TEAM_SCORE_PANES_SQL
from rillway.jobs.reports.suite import SCHEMAS
from rillway.jobs.weather.queries import TORNADO_COUNTS_SQL
from rillway.sources.catalog import LoadRejectedError
from rillway.sources.formats import export_rows
from rillway.sources.tables import load_table
from tests.comparing import query_duckdb, assert_matches_sql, assert_rows_equal


@pytest.fixture
def run(spark):
    return lambda command_line: main(command_line.split(), spark)


def test_every_command_has_help(capsys):
    parser = build_parser()
    for args in [[], *[[name] for name in COMMANDS]]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*args, "--help"])
        assert "usage: rillway" in capsys.readouterr().out


def test_registers_custom_function_as_command(spark, tmp_path):
    def generate_range(spark: SparkSession, below: int) -> DataFrame:
        """Return the integers from 0 up to but excluding ``below``."""
        return spark.range(below)

    main(
        f"count-up --below 2 --output {tmp_path}/numbers".split(),
        spark,
        build_parser({"count-up": generate_range}),
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/numbers"), [(0,), (1,)])


@pytest.mark.parametrize(("job", "mode"), [("1", "batch"), ("currency", "stream")])
def test_runs_auction_job_by_number_or_name_in_batch_or_stream_mode(
    spark, run, tiny_dir, tmp_path, job, mode
):
    run(f"auction --job {job} --mode {mode} --data-dir {tiny_dir} --output {tmp_path}")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/results"), auctions.CONVERTED_BIDS_SQL, tiny_dir
    )


def test_resuming_completed_replay_processes_no_batches(
    spark, run, small_dir, tmp_path, capsys
):
    command = f"game-team-panes --log {small_dir}/game_log.parquet --replay --output {tmp_path}/out"
    dropped_events = query_duckdb(
        f"FROM ({SCORE_EVENTS_SQL}) WHERE arrival_time >= window_start + INTERVAL 3 HOUR",
        small_dir,
    )
    run(f"{command} --lateness 120min")
    assert json.loads(capsys.readouterr().out) == {
        "batches": 2,
        "dropped_as_late": dropped_events.num_rows,
    }
    run(f"{command} --copy-to {tmp_path}/copy")
    assert json.loads(capsys.readouterr().out) == {
        "batches": 0,
        "dropped_as_late": dropped_events.num_rows,
    }
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/copy"), TEAM_SCORE_PANES_SQL, small_dir
    )


def test_table_to_table_job_is_idempotent(spark, run, small_dir, tmp_path):
    load_table(spark, small_dir, "weather_days").createOrReplaceTempView("reports")
    for _ in range(2):
        run(
            f"weather-tornadoes --reports reports --table tornadoes_by_month={tmp_path}/table"
        )
    assert_matches_sql(spark.table("tornadoes_by_month"), TORNADO_COUNTS_SQL, small_dir)


@pytest.mark.parametrize(
    "command",
    ["rides-load --messages ride_messages", "text-extract-words --documents benchmark"],
)
def test_stream_to_table_resumes_with_relative_path_and_new_catalog(
    spark, run, tiny_dir, tmp_path, command
):
    job, option, name = command.split()
    row_counts = []
    for _ in range(2):
        run(
            f"{job} {option} {tiny_dir}/{name}.parquet --table streamed --output {os.path.relpath(tmp_path)}"
        )
        row_counts.append(spark.table("streamed").count())
        spark.sql("DROP TABLE streamed")
    assert row_counts[0] == row_counts[1] > 0
    with pytest.raises(LoadRejectedError):
        run(
            f"{job} {option} {tiny_dir}/{name}.parquet --table {name}={tmp_path}/results --output {tmp_path}/other"
        )


def test_rejects_dates_outside_reporting_years(run, tiny_dir, tmp_path):
    date_options = "--start 2012-12-01 --end 2013-01-01"
    with pytest.raises(ValueError, match="2002 to 2012"):
        run(
            f"flights-delays --flights {tiny_dir}/flights.parquet --output {tmp_path} {date_options}"
        )


@pytest.mark.parametrize("switch", ["--compress", "--no-compress"])
def test_compress_flag_controls_output_codec(spark, run, tiny_dir, tmp_path, switch):
    export_rows(
        load_table(spark, tiny_dir, "coin_transactions"), f"{tmp_path}/in", "avro"
    )
    run(f"ledger-summarize --avro-files {tmp_path}/in --output {tmp_path}/out {switch}")
    output_bytes = next((tmp_path / "out").glob("part-*")).read_bytes()
    assert b"TransactionSummary" in output_bytes and (b"deflate" in output_bytes) == (
        switch == "--compress"
    )


def test_secret_is_read_from_file_and_not_leaked_to_output(run, tiny_dir, tmp_path):
    # Dummy secret for testing.
    (tmp_path / "secret").write_text("open sesame\n")
    options = (
        f"--fields email_address --secret {tmp_path}/secret --output {tmp_path}/out"
    )
    run(f"tokenize --rows {tiny_dir}/persons.parquet {options}")
    output_bytes = b"".join(
        gzip.decompress(part.read_bytes()) for part in (tmp_path / "out").glob("part-*")
    )
    assert (
        output_bytes
        and b"sesame" not in output_bytes
        and b".example" not in output_bytes
    )


def test_failing_report_does_not_stop_suite(spark, run, tmp_path):
    # Synthetic test data: the ``lineitem`` record is deliberately malformed.
    contents = {"customer": "1|Ada|3|-5.0|AUTO\n", "lineitem": "not|a|line\n"}
    for name in SCHEMAS:
        (tmp_path / name).write_text(contents.get(name, ""))
    run(
        f"reports --table-files {tmp_path} --output {tmp_path}/out --reports varied_baskets overdrawn_partners"
    )
    summary_df = spark.read.csv(f"{tmp_path}/out/summary", header=True).filter(
        "double(seconds) > 0"
    )
    expected = [
        ("varied_baskets", "failed", None),
        ("overdrawn_partners", "succeeded", "1"),
    ]
    assert_rows_equal(summary_df.select("report", "status", "rows"), expected)
