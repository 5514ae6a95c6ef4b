"""Tests for the output of the contact merge and tokenization jobs."""

from rillway.jobs.accounts import contacts, queries
from tests.comparing import query_duckdb, assert_rows_equal, collect_rows


def test_contacts_are_merged_quoted_and_counted(spark, tmp_path):
    # Synthetic test data.
    input_files = {
        "emails": 'A "x"\tb@example.com\nA "x"\ta@example.com\nbroken',
        "phones": " B\\\t1\n B\\\t1",
        "homes": "C\tz\nC\ty",
    }
    for name, content in input_files.items():
        (tmp_path / name).write_text(content)
    result = contacts.merge_contacts(
        spark, *[str(tmp_path / name) for name in [*input_files, "out"]]
    )
    expected = [
        ('A "x"', "a@example.com,b@example.com", "", ""),
        (" B\\", "", "1,1", ""),
        ("C", "", "", "y"),
    ]
    assert_rows_equal(result.rows, expected)
    assert result.metrics == {
        "without_email": 2,
        "without_phone": 2,
        "without_address": 2,
    }
    output_lines = [
        line
        for part_file in (tmp_path / "out").glob("part-*")
        for line in part_file.read_text().splitlines()
    ]
    assert sorted(line.split("\t")[0] for line in output_lines) == [
        '" B\\\\"',
        '"A \\"x\\""',
        '"C"',
    ]


def test_tokenization_round_trip(spark, small_dir):
    result = queries.tokenized_persons(spark, small_dir)
    original_rows = collect_rows(
        query_duckdb(
            "SELECT id, state, email_address, credit_card FROM persons", small_dir
        )
    )
    assert_rows_equal(result.drop("email_token", "card_token"), original_rows)
    pairs = set(collect_rows(result.select("restored_card", "card_token")))
    assert len(pairs) == len(dict(pairs)) == len({token for _, token in pairs})
    assert all(
        (card is None) == (token is None) and (card is None or card != token)
        for card, token in pairs
    )
