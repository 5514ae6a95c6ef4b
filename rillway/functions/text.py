"""Word tokenization, case conversion and string formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column

# Word patterns used by the text jobs.
LETTERS = r"\p{L}+"
WORD_CHARACTERS = r"[\p{L}\p{N}_']+"
ASCII_WORD = r"[A-Za-z']+"


def words(text: ColumnOrName, pattern: str = LETTERS) -> Column:
    """Explode ``text`` into one row per word."""
    return F.explode(F.regexp_extract_all(text, F.lit(pattern), 0))


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase with full Unicode case mapping. Plain ``lower`` uses the JVM locale, which may map I to a dotless i."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def upper_case(text: ColumnOrName) -> Column:
    """Uppercase with full Unicode case mapping, regardless of the JVM locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def to_delimited_string(
    *values: ColumnOrName, delimiter: str = ",", null: str = "null"
) -> Column:
    """Concatenate values of any type into a delimited string, using ``null`` as the placeholder for nulls."""
    return F.array_join(
        F.array(*[as_column(value).cast("string") for value in values]), delimiter, null
    )
