"""Reversible tokenization of sensitive fields."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rillway.functions.privacy import Secret, TokenCipher
from rillway.plans.sizing import ensure_parallelism
from rillway.sources.formats import export_rows, import_rows


def tokenize_table(
    rows: DataFrame, fields: Sequence[str], secret: Secret, output: str
) -> DataFrame:
    """Tokenize ``fields``, write the result as CSV and return the written rows.

    Tokenization is deterministic, so the tokenized fields can still be used as join and grouping keys.
    """
    cipher = TokenCipher(rows.sparkSession, secret)
    tokenized_df = ensure_parallelism(rows).withColumns(
        {field: cipher.tokenize(field, field) for field in fields}
    )
    export_rows(tokenized_df, output, "csv")
    return import_rows(rows.sparkSession, output, "csv", tokenized_df.schema)


def detokenize_table(
    protected: DataFrame, fields: Sequence[str], secret: Secret
) -> DataFrame:
    """Add a ``restored_<field>`` column with the decrypted value for each of the tokenized ``fields``."""
    cipher = TokenCipher(protected.sparkSession, secret)
    return protected.withColumns(
        {f"restored_{field}": cipher.restore(field, field) for field in fields}
    )
