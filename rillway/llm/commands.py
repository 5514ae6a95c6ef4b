"""CLI commands for the corpus operators. Filter, redact and mix commands keep all columns, so they can be chained."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.cli import build_parser
from rillway.llm.bpe import BytePairCodec
from rillway.llm.exact_dedup import drop_exact_duplicates
from rillway.llm.licenses import (
    load_builtin_catalogue,
    read_license_texts,
    scan_licenses,
)
from rillway.llm.mixing import plan_mixture
from rillway.llm.pii import find_pii
from rillway.llm.search import top_k_by_inner_product
from rillway.llm.secret_scan import (
    find_secrets,
    generate_synthetic_examples,
    train_secret_tagger,
)
from rillway.llm.simhash import SimHash
from rillway.llm.spans import redact_spans
from rillway.llm.token_files import TextEncoder, write_tokens
from rillway.llm.toxicity import train_toxicity_model
from rillway.plans.sizing import ensure_parallelism


def drop_toxic(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.7,
    prior: float | None = None,
) -> DataFrame:
    """Train a classifier on the documents labelled toxic, and keep documents that score below the threshold.

    ``prior`` is the fraction of toxic documents in the corpus, if known.
    """
    return train_toxicity_model(docs, labels, prior=prior).drop_toxic(docs, threshold)


def drop_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the document with the smallest id in each cluster."""
    return SimHash(shingle_words, max_distance).drop_near_duplicates(docs)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace email and IP addresses and card and phone numbers, including obfuscated ones, with their PII type."""
    return _redact(docs, find_pii)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Replace passwords, tokens and keys with their secret type."""
    tagger = train_secret_tagger(generate_synthetic_examples(docs))
    return _redact(docs, lambda df: find_secrets(df, tagger))


def list_licenses(docs: DataFrame, more_texts: str | None = None) -> DataFrame:
    """Detect each document's licences. ``more_texts`` is a directory of extra licence files, each named after its licence."""
    catalogue = load_builtin_catalogue(docs.sparkSession)
    if more_texts:
        catalogue = catalogue.union(read_license_texts(docs.sparkSession, more_texts))
    return scan_licenses(docs, catalogue)


def mix(
    docs: DataFrame,
    weights: Sequence[str],
    budget_ratio: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample sources to match their target weights, each given as SOURCE=WEIGHT."""
    source_weights = {
        source: float(weight)
        for source, weight in (pair.rsplit("=", 1) for pair in weights)
    }
    return plan_mixture(
        docs,
        source_weights,
        budget_ratio=budget_ratio,
        max_epochs=max_epochs,
        seed=seed,
    ).documents()


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode each document to ``token_ids`` using the byte-level BPE ranks in a .tiktoken file."""
    return ensure_parallelism(docs).select(
        "doc_id", BytePairCodec.from_file(ranks).encode("text").alias("token_ids")
    )


def pack_tokens(
    docs: DataFrame, tokenizer: str, end_id: int, output: str, shards: int | None = None
) -> None:
    """Encode documents with a tokenizer JSON file and write bit-packed token shards, ordered by document id."""
    write_tokens(docs, output, TextEncoder(tokenizer), end_id=end_id, shards=shards)


COMMANDS: dict[str, Callable] = {
    "drop-toxic": drop_toxic,
    "drop-copies": drop_copies,
    "drop-near-copies": drop_near_copies,
    "redact-personal-data": redact_personal_data,
    "redact-secrets": redact_secrets,
    "licenses": list_licenses,
    "mix": mix,
    "encode": encode,
    "pack-tokens": pack_tokens,
    "search": top_k_by_inner_product,
}


def build_corpus_parser() -> argparse.ArgumentParser:
    return build_parser(
        COMMANDS, "rillway.llm", "Prepare training data for language models."
    )


def _redact(docs: DataFrame, find_spans: Callable[[DataFrame], DataFrame]) -> DataFrame:
    scanned_df = find_spans(docs.select(F.struct("*").alias("row"), "text"))
    return scanned_df.select(
        F.col("row").withField("text", redact_spans("text", "spans")).alias("row")
    ).select("row.*")
