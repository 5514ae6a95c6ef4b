"""PII detection, masking and reversible tokenization."""

import hashlib
import hmac
from collections.abc import Mapping
from typing import NewType

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, as_column
from rillway.functions.regex import find_all

# Regex for each built-in PII type. The guard at the start of the email pattern doesn't affect what matches: it
# prevents the search from restarting at every character of a long word.
INFO_TYPES = {
    "EMAIL_ADDRESS": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+[.][A-Za-z]{2,}",
    "PHONE_NUMBER": r"[+]1 [(][0-9]{3}[)] [0-9]{3}-[0-9]{4}",
    "IP_ADDRESS": r"[0-9]{1,3}([.][0-9]{1,3}){3}",
    "CREDIT_CARD_NUMBER": r"[0-9]{13,19}",
}
MASK_CHAR = "#"

# A password. The CLI reads it from a file to keep it out of process listings.
Secret = NewType("Secret", str)


def split_by_findings(text: ColumnOrName, pattern: str) -> Column:
    """Split text into ``(gap, finding)`` structs that concatenate to the original. The last finding is null."""

    def zip_with_findings(gaps: Column) -> Column:
        findings = F.when(F.size(gaps) > 1, find_all(text, pattern)).otherwise(
            F.array()
        )
        return F.zip_with(
            gaps,
            findings,
            lambda gap, finding: F.struct(gap.alias("gap"), finding.alias("finding")),
        )

    return F.transform(F.array(F.split(text, pattern)), zip_with_findings)[0]


def locate_findings(text: ColumnOrName, pattern: str) -> Column:
    """Return the matches as an array of ``(start_char, finding)`` structs with 1-based positions."""

    def prefix_sum_step(sums: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def compute_positions(segments: Column) -> Column:
        # Use a Hillis-Steele prefix sum: appending one sum at a time would copy the array for every element.
        lengths = F.transform(
            segments,
            lambda seg: F.length(F.concat(seg["gap"], seg["finding"])).cast("long"),
        )
        ends = F.aggregate(
            F.sequence(F.lit(0), F.log2(F.array_size(segments)).cast("int")),
            lengths,
            prefix_sum_step,
        )
        starts = F.zip_with(
            segments, ends, lambda seg, end: end - F.length(seg["finding"]) + 1
        )
        findings = F.arrays_zip(starts, segments["finding"]).cast(
            "array<struct<start_char: long, finding: string>>"
        )
        return F.slice(findings, 1, F.array_size(segments) - 1)

    return F.transform(F.array(split_by_findings(text, pattern)), compute_positions)[0]


def mask_pii(text: ColumnOrName, info_types: Mapping[str, str] = INFO_TYPES) -> Column:
    """Mask every character of each PII match. Each pattern is matched against the original text."""
    text = as_column(text)

    def mask_segment(segment: Column) -> Column:
        return F.concat_ws(
            "", segment["gap"], F.repeat(F.lit(MASK_CHAR), F.length(segment["finding"]))
        )

    def merge_masks(acc: Column, masked: Column) -> Column:
        chars = F.zip_with(
            F.split(acc, ""),
            F.split(masked, ""),
            lambda a, b: F.when(b == MASK_CHAR, b).otherwise(a),
        )
        return (
            F.when(masked == text, acc)
            .when(acc == text, masked)
            .otherwise(F.array_join(chars, ""))
        )

    masked_texts = [
        F.array_join(F.transform(split_by_findings(text, p), mask_segment), "")
        for p in info_types.values()
    ]
    return F.aggregate(F.array(*masked_texts), text, merge_masks)


class TokenCipher:
    """Deterministic, authenticated encryption of column values: equal values of a field get equal tokens.

    A token is the AES-256-GCM ciphertext of the value. Its nonce is an HMAC-SHA-256 of the field name and the
    value, so a nonce is only reused for identical plaintext. Keys are passed to executors through a scalar
    subquery rather than as literals, which keeps them out of printed query plans and event logs.
    """

    _KEY_STRETCHING = 100_000
    _HMAC_BLOCK = 64

    def __init__(self, spark: SparkSession, secret: Secret) -> None:
        if not secret:
            raise ValueError("the secret must not be empty")
        master_key = hashlib.pbkdf2_hmac(
            "sha256", secret.encode(), b"rillway tokens", self._KEY_STRETCHING
        )
        nonce_key = hmac.digest(master_key, b"nonce", "sha256").ljust(
            self._HMAC_BLOCK, b"\0"
        )
        inner_key, outer_key = (
            bytes(byte ^ pad for byte in nonce_key) for pad in (0x36, 0x5C)
        )
        key_rows = [
            ((hmac.digest(master_key, b"cipher", "sha256"), inner_key, outer_key),)
        ]
        schema = "keys struct<cipher: binary, inner: binary, outer: binary>"
        self._keys = spark.createDataFrame(
            spark.sparkContext.parallelize(key_rows, 1), schema
        ).scalar()

    def tokenize(self, value: ColumnOrName, field: str) -> Column:
        plaintext = as_column(value).cast("binary")
        aad = F.lit(field.encode() + b"\0")
        inner_digest = F.unhex(
            F.sha2(F.concat(self._keys["inner"], aad, plaintext), 256)
        )
        nonce = F.unhex(
            F.substring(F.sha2(F.concat(self._keys["outer"], inner_digest), 256), 1, 24)
        )
        return F.hex(
            F.aes_encrypt(
                plaintext, self._keys["cipher"], F.lit("GCM"), F.lit("NONE"), nonce, aad
            )
        )

    def restore(self, token: ColumnOrName, field: str) -> Column:
        """The original value. Fails on a token that was altered, or made with another secret or for another field."""
        aad = F.lit(field.encode() + b"\0")
        return F.aes_decrypt(
            F.unhex(token), self._keys["cipher"], F.lit("GCM"), F.lit("NONE"), aad
        ).cast("string")
