"""PII detection and masking for free text."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.privacy import INFO_TYPES, MASK_CHAR, locate_findings, mask_pii
from rillway.operators.batching import assign_batch_numbers
from rillway.plans.sizing import ensure_parallelism


def inspect_text(
    documents: DataFrame, info_types: Mapping[str, str] = INFO_TYPES
) -> DataFrame:
    """Return one row per PII finding, with its info type and 1-based start position."""
    finding_structs = [
        F.struct(
            F.lit(name).alias("info_type"),
            locate_findings("text", pattern).alias("findings"),
        )
        for name, pattern in info_types.items()
    ]
    by_type = ensure_parallelism(documents.select("doc_id", "text")).select(
        "doc_id", F.inline(F.array(*finding_structs))
    )
    return by_type.select("doc_id", "info_type", F.inline("findings"))


def mask_text(
    documents: DataFrame, info_types: Mapping[str, str] = INFO_TYPES
) -> DataFrame:
    """Mask PII character by character, and return each masked text with the number of characters changed."""
    masked_df = ensure_parallelism(documents.select("doc_id", "text")).withColumn(
        "masked_text", mask_pii("text", info_types)
    )
    unmasked_before, unmasked_after = (
        F.length(F.replace(column, F.lit(MASK_CHAR)))
        for column in ("text", "masked_text")
    )
    masked_count = F.coalesce(unmasked_before - unmasked_after, F.lit(0)).cast("long")
    return masked_df.select("doc_id", "masked_text", masked_count.alias("masked_chars"))


def batch_requests(documents: DataFrame, budget: int = 20_000) -> DataFrame:
    """Batch each source's documents in ascending ID order to fit a request size limit of ``budget`` bytes."""
    doc_sizes = documents.selectExpr(
        "source", "doc_id", "coalesce(octet_length(text), 0) AS bytes"
    )
    batched = assign_batch_numbers(
        doc_sizes, ["source"], ["doc_id"], budget=budget, weight="bytes"
    )
    return batched.groupBy("source", "batch_no").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("documents"),
        F.sum("bytes").alias("batch_bytes"),
    )
