"""Queries that run the operators with production settings on the ``documents``, ``labels`` and ``embeddings`` tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillway.functions.columns import named
from rillway.llm import pii, secret_scan
from rillway.llm.bpe import BytePairCodec
from rillway.llm.exact_dedup import find_exact_duplicates
from rillway.llm.licenses import scan_licenses
from rillway.llm.mixing import Mixture, assign_cyclic_weights, plan_mixture
from rillway.llm.search import quantize, top_k_by_inner_product
from rillway.llm.simhash import SimHash
from rillway.llm.spans import Rule, format_spans
from rillway.llm.token_files import TextEncoder, read_tokens, write_tokens
from rillway.llm.token_ids import tokenizer_path
from rillway.llm.toxicity import ToxicityModel, train_toxicity_model
from rillway.plans.lineage import new_temp_path
from rillway.plans.sizing import ensure_parallelism
from rillway.sources.tables import load_table

SIMHASH = SimHash(shingle_words=4, max_distance=4)
TOXICITY_THRESHOLD = 0.7


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal, and the smallest id among its near duplicates."""
    groups = SIMHASH.near_duplicates(load_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return find_exact_duplicates(load_table(spark, data_dir, "documents"))


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW equal AS (PARTITION BY coalesce(text, ''))
"""


def plan_training_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture of 1.5x the corpus word count, with cyclic 5:2:1 source weights and at most two epochs."""
    return plan_mixture(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), budget_ratio=1.5, max_epochs=2
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mixture."""
    return plan_training_mixture(load_table(spark, data_dir, "documents")).report()


def is_held_out() -> Column:
    """Return a predicate for the third of the documents excluded from training to evaluate the classifier."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the documents and labels that aren't held out."""
    labels = load_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity_model(
        docs.filter(~is_held_out()), labels.filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label at the production threshold."""
    docs = load_table(spark, data_dir, "documents")
    scored = ensure_parallelism(docs).select(
        "doc_id",
        *named(
            held_out=is_held_out(), score=fit_toxicity_model(docs, data_dir).score()
        ),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def packed_token_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as packed token files, read them back, and return each document's location and checksum."""
    encoder = TextEncoder(
        tokenizer_path("word_bpe_49k.json", tokenizer_dir), by_word=True
    )
    output_dir = new_temp_path(spark, "tokens")
    write_tokens(
        load_table(spark, data_dir, "documents"), output_dir, encoder, end_id=1
    )
    return (
        read_tokens(spark, output_dir, as_bytes=True)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def byte_pair_encode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's binary ``token_ids``, its token count, and digests of the ids and the decoded text."""
    codec = BytePairCodec.from_file(
        tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    encoded = ensure_parallelism(docs).select(
        "doc_id", codec.round_trip("text", as_bytes=True).alias("trip")
    )
    return encoded.selectExpr(
        "doc_id",
        "octet_length(trip.ids) div 4 AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
        "trip.ids AS token_ids",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the digests used to verify each document's BPE encode/decode round trip."""
    return byte_pair_encode(
        load_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the top five other vectors by inner product, with components quantized to 1/256."""
    vectors = load_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("embedding")
    )
    return top_k_by_inner_product(
        vectors.filter("vec_id % 50 = 0"), vectors, 5, exclude_own_id=True
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII found in each document."""
    return _summarize_findings(
        pii.find_pii(load_table(spark, data_dir, "documents")), pii.RULES
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a secret tagger on the corpus, then summarize the secrets found in each document."""
    docs = load_table(spark, data_dir, "documents")
    tagger = secret_scan.train_secret_tagger(
        secret_scan.generate_synthetic_examples(docs)
    )
    return _summarize_findings(
        secret_scan.find_secrets(docs, tagger), secret_scan.RULES
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a comma-separated list of the licenses each document matches or references."""
    scanned = scan_licenses(load_table(spark, data_dir, "documents"))
    return scanned.withColumn("licenses", F.array_join("licenses", ","))


def _summarize_findings(scanned: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return per-rule counts and a digest of the base spans, followed by all spans and the number of non-base spans."""
    with_base_spans = scanned.select(
        "doc_id", "spans", F.expr("filter(spans, span -> span.base)").alias("base")
    )
    counts = {
        f"n_{rule.kind}": f"bigint(size(filter(base, span -> span.kind = '{rule.kind}')))"
        for rule in rules
    }
    summary_cols = named(
        base_sha256=F.sha2(format_spans("base"), 256), spans=format_spans("spans")
    )
    return with_base_spans.select(
        "doc_id",
        *named(**counts),
        *summary_cols,
        F.expr("bigint(size(spans) - size(base)) AS n_added"),
    )
