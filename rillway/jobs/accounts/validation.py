"""Name tokenization and card validation using Python UDFs called from SQL."""

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from rillway.operators.sql import ScalarFunction, TableFunction, run_sql
from rillway.plans.sizing import ensure_parallelism

_CARD_DIGITS = 16

NAME_TOKENS_AND_CARDS = """
SELECT id, token_no, token, card_valid
FROM (SELECT id, name, card_is_valid(credit_card) AS card_valid FROM persons), LATERAL name_tokens(name)
"""


class NameTokens(TableFunction):
    """Table function that splits a name on spaces and emits each token with its 1-based position."""

    returns = "token_no int, token string"

    def setup(self) -> None:
        self._token = re.compile("[^ ]+")

    def generate(self, name: str | None) -> Iterable[tuple[int, str]]:
        return enumerate(self._token.findall(name or ""), start=1)


class CardIsValid(ScalarFunction):
    """Scalar UDF that checks whether a card number has 16 digits and passes the Luhn check, ignoring spaces."""

    returns = "boolean"

    def setup(self) -> None:
        self._factors = np.resize([2, 1], _CARD_DIGITS)

    def evaluate(self, cards: pd.Series) -> pd.Series:
        numbers = cards.astype("string").str.replace(" ", "")
        is_valid = numbers.str.fullmatch(f"[0-9]{{{_CARD_DIGITS}}}")
        well_formed = is_valid.fillna(False)
        digits = np.frombuffer(
            "".join(numbers[well_formed]).encode(), np.uint8
        ).reshape(-1, _CARD_DIGITS) - ord("0")
        tens, ones = np.divmod(digits * self._factors, 10)
        is_valid[well_formed] = (tens + ones).sum(axis=1) % 10 == 0
        return is_valid


def name_tokens_and_cards(persons: DataFrame) -> DataFrame:
    """Return one row per token of each person's name, with a flag for whether their card number is valid."""
    NameTokens().register(persons.sparkSession, "name_tokens")
    CardIsValid().register(persons.sparkSession, "card_is_valid")
    return run_sql(
        NAME_TOKENS_AND_CARDS,
        {"persons": ensure_parallelism(persons.select("id", "name", "credit_card"))},
    )
