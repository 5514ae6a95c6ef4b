"""Test that operators return the same rows when tasks fail partway through and are retried."""

import pytest

from rillway.llm import commands, queries
from rillway.llm.exact_dedup import find_exact_duplicates
from rillway.llm.search import top_k_by_inner_product
from rillway.llm.token_files import TextEncoder, read_tokens, write_tokens
from rillway.llm.token_ids import tokenizer_path
from rillway.plans.lineage import new_temp_path
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import generate_text
from tests.sessions import fail_first_attempt, table


def pack_and_read_tokens(docs):
    output_dir = new_temp_path(docs.sparkSession, "tokens")
    write_tokens(
        docs, output_dir, TextEncoder(tokenizer_path("word_bpe_49k.json")), end_id=1
    )
    return read_tokens(docs.sparkSession, output_dir)


OPERATORS = {
    "exact duplicates": find_exact_duplicates,
    "near duplicates": queries.SIMHASH.near_duplicates,
    "mixing": lambda docs: queries.plan_training_mixture(docs).report(),
    "toxicity": lambda docs: commands.drop_toxic(
        docs, docs.select("doc_id", "toxic")
    ).select("doc_id"),
    "search": lambda docs: top_k_by_inner_product(
        docs, docs, 3, vec_id="doc_id", shard_size=50
    ),
    "token files": pack_and_read_tokens,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, tmp_path, hot_keys_split, name):
    # "zarquon" is a synthetic toxic term. A third of the rows are duplicates of a single row.
    rows = [
        (
            n,
            generate_text(n) + " zarquon" * (n % 5 == 0),
            "abc"[n % 3],
            n % 5 == 0,
            [n % 7, n % 11],
        )
        for n in range(100)
    ]
    schema = (
        "doc_id long, text string, source string, toxic boolean, embedding array<long>"
    )
    table(spark, schema, rows + [rows[1]] * 50).repartition(2).write.parquet(
        f"{tmp_path}/docs"
    )
    docs = spark.read.parquet(f"{tmp_path}/docs")
    assert_rows_equal(
        OPERATORS[name](fail_first_attempt(docs)), collect_rows(OPERATORS[name](docs))
    )
