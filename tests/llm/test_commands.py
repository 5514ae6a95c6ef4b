"""Tests for the corpus CLI commands, run in the shared test SparkSession."""

import pytest

from rillway.cli import main
from rillway.llm.commands import COMMANDS, build_corpus_parser
from rillway.llm.token_files import read_tokens
from rillway.llm.token_ids import tokenizer_path
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, generate_text
from tests.sessions import table


@pytest.fixture
def run(spark):
    return lambda command: main(command.split(), spark, build_corpus_parser())


def test_every_command_has_help(capsys):
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            build_corpus_parser().parse_args([name, "--help"])
        assert f"usage: rillway.llm {name}" in capsys.readouterr().out


def test_commands_chain_into_pipeline(spark, run, tmp_path):
    # The email address, password and toxic term are synthetic test data.
    sensitive_text = "write to jo [at] example [dot] org with password=hunter2hunter2"
    rows = [
        (n, generate_text(n) + " zarquon" * (n % 5 == 0), "web") for n in range(100)
    ]
    rows += [
        (100, generate_text(1), "web"),
        (101, generate_text(2).upper(), "web"),
        (102, sensitive_text, "mail"),
    ]
    docs_df = documents(spark, rows, "doc_id long, text string, source string")
    docs_df.write.parquet(f"{tmp_path}/0")
    table(
        spark, "doc_id long, toxic int", [(n, 1) for n in range(0, 80, 5)]
    ).write.parquet(f"{tmp_path}/labels")
    steps = [
        f"drop-toxic --labels {tmp_path}/labels --prior 0.2",
        "drop-copies",
        "drop-near-copies",
        "redact-personal-data",
        "redact-secrets",
        "mix --weights mail=1 --max-epochs 2",
    ]
    for index, step in enumerate(steps):
        run(f"{step} --docs {tmp_path}/{index} --output {tmp_path}/{index + 1}")

    expected_ids = [(n,) for n in range(2, 100) if n % 5] + [(100,), (102,)]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/5").select("doc_id"), expected_ids
    )
    mixed_df = spark.read.parquet(f"{tmp_path}/6")
    assert mixed_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        mixed_df.select("doc_id", "text"), [(102, "write to [EMAIL] with [ASSIGN]")] * 2
    )


def test_tiktoken_and_json_vocabularies_produce_same_token_ids(spark, run, tmp_path):
    documents(spark, [(1, generate_text(1)), (2, None)]).write.parquet(
        f"{tmp_path}/docs"
    )
    vocab_path = tokenizer_path("byte_bpe_50k")
    run(
        f"encode --docs {tmp_path}/docs --ranks {vocab_path}.tiktoken --output {tmp_path}/ids"
    )
    run(
        f"pack-tokens --docs {tmp_path}/docs --tokenizer {vocab_path}.json --end-id 7 --output {tmp_path}/packed"
    )
    expected = [
        (doc_id, [*ids, 7])
        for doc_id, ids in collect_rows(spark.read.parquet(f"{tmp_path}/ids"))
    ]
    assert_rows_equal(
        read_tokens(spark, f"{tmp_path}/packed").select("doc_id", "ids"), expected
    )


def test_custom_licenses_extend_built_in_licenses(spark, run, tmp_path):
    (tmp_path / "House.txt").write_text("Be kind.")
    documents(spark, [(1, "be kind\nReleased under the MIT License.")]).write.parquet(
        f"{tmp_path}/docs"
    )
    run(
        f"licenses --docs {tmp_path}/docs --more-texts {tmp_path}/House.txt --output {tmp_path}/found"
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/found").select("licenses"),
        [(["House", "MIT"],)],
    )
