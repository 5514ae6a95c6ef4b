"""Run the account jobs on a directory containing the ``persons`` and ``person_changes`` tables."""

from pyspark.sql import DataFrame, SparkSession

from rillway.functions.privacy import Secret
from rillway.jobs.accounts import changes, protection, validation
from rillway.plans.lineage import new_temp_path
from rillway.sources.tables import load_table
from rillway.streaming.feeds import ARRIVAL_COLUMN, replay

# For demos only. Use a separate secret for real data.
EXAMPLE_SECRET = Secret("example secret")


def current_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``persons`` table after applying its entire CDC feed."""
    cdc_df = load_table(spark, data_dir, "person_changes").select(
        "person_id", "change_seq", "after_row", ARRIVAL_COLUMN
    )
    return changes.apply_changes(
        load_table(spark, data_dir, "persons"), replay(cdc_df, end=False)
    ).drain(spark)


CURRENT_PERSONS_SQL = """
SELECT id, name, email_address, credit_card, city, state, NULL::BIGINT AS last_seq
FROM persons
WHERE id NOT IN (SELECT person_id FROM person_changes)
UNION ALL
SELECT person_id, after_row.*, change_seq
FROM person_changes
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY change_seq DESC) = 1 AND after_row IS NOT NULL
"""


PERSONS_VIA_DATABASE_SQL = (
    "SELECT id, name, email_address, state, date_time FROM persons"
)


def name_tokens_and_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each person's name into tokens and flag whether their card number passes the Luhn check."""
    return validation.name_tokens_and_cards(load_table(spark, data_dir, "persons"))


NAME_TOKENS_AND_CARDS_SQL = """
SELECT id, generate_subscripts(tokens, 1)::INT AS token_no, unnest(tokens) AS token,
       CASE WHEN regexp_full_match(digits, '[0-9]{16}')
            THEN list_sum([p // 10 + p % 10 FOR p IN [digits[i]::INT * (1 + i % 2) FOR i IN range(1, 17)]]) % 10 = 0
            WHEN digits IS NOT NULL THEN false END AS card_valid
FROM (SELECT id, regexp_extract_all(name, '[^ ]+') AS tokens, replace(credit_card, ' ', '') AS digits FROM persons)
"""


def tokenized_persons(
    spark: SparkSession, data_dir: str, secret: Secret = EXAMPLE_SECRET
) -> DataFrame:
    """Tokenize email addresses and card numbers, and return the written tokens with their detokenized values."""
    fields = ["email_address", "credit_card"]
    persons_df = load_table(spark, data_dir, "persons").select("id", "state", *fields)
    tokenized_df = protection.tokenize_table(
        persons_df, fields, secret, new_temp_path(spark, "protected")
    )
    restored_df = protection.detokenize_table(tokenized_df, fields, secret)
    return restored_df.toDF(
        "id", "state", "email_token", "card_token", "restored_email", "restored_card"
    )


def flat_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened change log with camelCase column names and no card numbers."""
    return changes.flatten_change_log(load_table(spark, data_dir, "person_changes"))


FLAT_CHANGE_LOG_SQL = """
SELECT change_seq AS changeSeq, person_id AS personId,
       before_row.name AS beforeRowName, before_row.email_address AS beforeRowEmailAddress,
       before_row.city AS beforeRowCity, before_row.state AS beforeRowState,
       after_row.name AS afterRowName, after_row.email_address AS afterRowEmailAddress,
       after_row.city AS afterRowCity, after_row.state AS afterRowState, change_time AS changeTime
FROM person_changes
"""
