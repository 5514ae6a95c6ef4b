"""Two-pass exact deduplication using a Bloom filter, with no Python code running on the executors.

The first pass builds a filter of potentially duplicated text hashes. The second shuffles only the rows that match the
filter and compares them by SHA-256; all other rows are known to be unique and skip the shuffle. If a corpus has too
many duplicates for ``max_filter_words``, more rows are shuffled but the result is the same.

Texts are compared byte for byte; pass an expression as ``text`` to normalize them first. Null is treated as empty.
Among duplicates, the row with the largest id is kept, with null ids ranked lowest. Ties keep exactly one row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, named
from rillway.llm.bloom import MAX_WORDS, BloomFilter
from rillway.llm.columns import deduplicate_by_key, text_or_empty
from rillway.plans.lineage import materialize
from rillway.plans.skew import skew_join


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    text: ColumnOrName = "text",
    doc_id: str = "doc_id",
    max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return one row per distinct text, with all columns unchanged."""
    content = text_or_empty(text)
    duplicate_filter = BloomFilter.of_repeated(
        docs, F.xxhash64(content), max_filter_words
    )
    candidates, unique = duplicate_filter.split(docs, F.xxhash64(content))
    return unique.union(
        deduplicate_by_key(candidates, F.sha2(content, 256), F.col(doc_id))
    )


def find_exact_duplicates(
    docs: DataFrame,
    *,
    text: ColumnOrName = "text",
    doc_id: str = "doc_id",
    max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the retained row's id), ``group_size``, ``kept`` and ``text_sha256`` per row.

    The texts are read once; both passes run on their materialized digests.
    """
    # The serial number breaks ties between identical rows. Materializing it keeps it stable across task retries.
    columns = named(doc_id=F.col(doc_id), text_sha256=F.sha2(text_or_empty(text), 256))
    digests = materialize(
        docs.select(*columns, F.monotonically_increasing_id().alias("serial"))
    )
    duplicate_filter = BloomFilter.of_repeated(
        digests, F.xxhash64("text_sha256"), max_filter_words
    )
    candidates, unique = duplicate_filter.split(digests, F.xxhash64("text_sha256"))

    row_key = F.struct("doc_id", "serial")
    groups = candidates.groupBy("text_sha256").agg(
        *named(keeper=F.max(row_key), group_size=F.count("*"))
    )
    annotated_candidates = skew_join(candidates, materialize(groups), ["text_sha256"])
    singletons = unique.withColumns(
        {"keeper": row_key, "group_size": F.lit(1).cast("long")}
    )
    return singletons.unionByName(annotated_candidates).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "keeper.serial = serial AS kept",
        "text_sha256",
    )
