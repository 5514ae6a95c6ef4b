"""License detection by hashing canonicalized text, following the SPDX matching guidelines.

Case, whitespace, punctuation, list markers, copyright lines and spelling variants don't affect a license's meaning,
so they are removed or normalized. The SHA-256 of the result is hash-joined to the digests of known license texts. The
full text is looked up, as is each paragraph and line, so notices embedded in other text are also detected. Any change
in wording changes the digest: there is no fuzzy matching, so "not licensed under ..." is never mistaken for a grant.
A list marker like ``2.`` is only recognized at the start of a line, so rewrapping that moves one changes the digest.

Null or empty text has the empty string's digest and no license. Rows with the same id and canonical text yield one row.
"""

import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, named
from rillway.llm.columns import apply_in_chunks, to_valid_utf8
from rillway.llm.known_licenses import iter_license_digests, iter_license_texts
from rillway.plans.lineage import materialize
from rillway.plans.sizing import ensure_parallelism
from rillway.plans.skew import skew_join

MAX_BROADCAST_DIGESTS = 200_000

# Maps spelling variants in license texts to their canonical form.
_EQUIVALENTS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
_VARIANT = re.compile("|".join(_EQUIVALENTS))

# RE2 syntax. A wrapped line of license text may also start with "copyright", but never followed by a symbol or year.
_LINE_START = r"(?m)^[^\pL\pN\n©]*"
_COPYRIGHT_LINE = rf"{_LINE_START}(?:(?:copyright:? *(?:\(c\)|©|\pN|[\[<{{])|©|\(c\) *\pN).*|all rights reserved)"
_ITEM = "(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})"
# Parenthesized markers are removed at any position, since wrapping can move them to or from the start of a line.
_LIST_MARKER = rf"{_LINE_START}{_ITEM}[.)][ \t]|\({_ITEM}\)"
_PUNCTUATION = r"[^\pL\pN \n]+"


def canonicalize_lines(text: ColumnOrName) -> Column:
    """Reduce text to its canonical form of lowercase letters and digits, preserving line breaks."""
    return apply_in_chunks(_canonicalize_texts, to_valid_utf8(text), "string")


def build_catalogue(texts: DataFrame) -> DataFrame:
    """Build a ``(license, digest)`` catalogue from ``(license, text)`` rows. Combine catalogues with ``union``."""
    digests = texts.select(
        "license",
        F.sha2(_remove_line_breaks(canonicalize_lines("text")), 256).alias("digest"),
    )
    return digests.filter(F.col("digest") != F.sha2(F.lit(""), 256))


def load_builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Load the built-in license catalogue."""

    def to_dataframe(pairs: Iterable[tuple[str, str]], value_column: str) -> DataFrame:
        return spark.createDataFrame(
            pa.table(list(zip(*pairs, strict=True)), ["license", value_column])
        )

    return build_catalogue(to_dataframe(iter_license_texts(), "text")).union(
        to_dataframe(iter_license_digests(), "digest")
    )


def read_license_texts(spark: SparkSession, path: str) -> DataFrame:
    """Build a catalogue from text files named after their licenses, such as those in the SPDX License List."""
    files = spark.read.text(path, wholetext=True)
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return build_catalogue(files.select(*named(license=license_id, text="value")))


def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    *,
    text: ColumnOrName = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return ``doc_id``, ``canonical_sha256``, sorted ``licenses`` and ``is_license`` (full-text match) per document.

    Catalogues with more than ``MAX_BROADCAST_DIGESTS`` digests use a shuffle join. Texts are never shuffled.
    """
    catalogue = (
        load_builtin_catalogue(docs.sparkSession) if catalogue is None else catalogue
    )
    licenses_by_digest = materialize(
        catalogue.groupBy("digest").agg(F.collect_set("license").alias("licenses"))
    )

    canonical = ensure_parallelism(docs).select(
        *named(doc_id=F.col(doc_id), lines=canonicalize_lines(text))
    )
    paragraphs = F.when(
        F.contains("lines", F.lit("\n\n")),
        F.transform(F.split("lines", "\n\n"), _remove_line_breaks),
    )
    parts = F.array_remove(
        F.concat(F.split("lines", "\n"), F.coalesce(paragraphs, F.array())), ""
    )
    doc_digest = F.sha2(_remove_line_breaks(F.col("lines")), 256).alias(
        "canonical_sha256"
    )
    digests = canonical.select(
        "doc_id",
        doc_digest,
        F.transform(parts, lambda part: F.sha2(part, 256)).alias("parts"),
    )
    probes = digests.select(
        "doc_id",
        "canonical_sha256",
        F.explode(F.array_append("parts", F.col("canonical_sha256"))),
    )
    probes = probes.withColumnRenamed("col", "digest")

    if licenses_by_digest.count() <= MAX_BROADCAST_DIGESTS:
        joined = probes.join(F.broadcast(licenses_by_digest), "digest", "left")
    else:
        joined = skew_join(probes, licenses_by_digest, ["digest"], "left")
    filtered = joined.filter("licenses IS NOT NULL OR digest = canonical_sha256")
    return filtered.groupBy("doc_id", "canonical_sha256").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("licenses")))).alias(
            "licenses"
        ),
        F.expr("any(licenses IS NOT NULL AND digest = canonical_sha256)").alias(
            "is_license"
        ),
    )


def _remove_line_breaks(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"), F.lit(""))


def _canonicalize_texts(texts: pa.Array) -> pa.Array:
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    has_variant = pc.match_substring_regex(lowered, _VARIANT.pattern)
    replacements = [
        _VARIANT.sub(lambda match: _EQUIVALENTS[match[0]], text)
        for text in lowered.filter(has_variant).to_pylist()
    ]
    normalized = pc.replace_with_mask(
        lowered, has_variant, pa.array(replacements, pa.string())
    )
    for pattern in (f"{_COPYRIGHT_LINE}|{_LIST_MARKER}", _PUNCTUATION):
        normalized = pc.replace_substring_regex(normalized, pattern, "")
    return pc.replace_substring(normalized, " ", "")
