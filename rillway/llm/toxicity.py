"""Toxicity scoring with a positive-unlabelled (PU) classifier trained on confirmed toxic documents and unlabelled text.

Moderators confirm toxic documents but rarely clean ones, and the corpus contains unreported toxic text. Treating that
text as negative would train the classifier to miss it; ``positive_unlabelled`` corrects for this bias.

A score depends only on which words occur in the text at least once, twice or four times. It is not normalized by
document length, and a word that is harmless when used once can still raise the score when repeated.
Null and empty texts get the model's minimum score. If no word is predictive of the positives, every text scores 0.
Null labels and labels with no matching document are ignored. A document is positive if any of its labels is positive.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillway.functions.columns import ColumnOrName, named
from rillway.llm.columns import apply_in_chunks, to_valid_utf8, seeded_sample
from rillway.llm.hashing import ByteWindows, hash_to_buckets
from rillway.llm.positive_unlabelled import fit_positive_unlabelled, sigmoid
from rillway.llm.ragged import (
    to_list_array,
    flatten_bytes,
    flatten_numbers,
    offsets_to_row_ids,
    iter_row_groups,
)
from rillway.plans.lineage import materialize
from rillway.plans.sizing import MEBIBYTE, ensure_parallelism

_WORD_HASH_BITS = 40
_STEM_BYTES = (4, 6)
_HASHES_PER_WORD = 1 + len(_STEM_BYTES)
_COUNT_THRESHOLDS = np.array([1, 2, 4])
# About 1% of words reach a log-likelihood ratio of 3 by chance.
_MIN_EVIDENCE = 3.0
_DECISIVE_WEIGHT = 8.0
_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over toxic word features. Each entry in ``words`` encodes a word hash and a minimum count."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return a score from 0 to 1, where higher means more likely to be toxic."""
        return apply_in_chunks(self._scores, to_valid_utf8(text), "double")

    def drop_toxic(
        self, docs: DataFrame, threshold: float, text: ColumnOrName = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return ensure_parallelism(docs).filter(self.score(text) < threshold)

    def _scores(self, texts: pa.Array) -> pa.Array:
        indices, offsets = flatten_numbers(
            _lookup_vocabulary_indices(texts, self.words)
        )
        return pa.array(
            sigmoid(
                self.bias
                + np.bincount(
                    offsets_to_row_ids(offsets), self.weights[indices], len(texts)
                )
            )
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    prior: float | None = None,
    max_positives: int = 8_000,
    max_unlabelled: int = 24_000,
    max_words: int = 4096,
    l1_penalty: float = 0.1,
    steps: int = 150,
    seed: int = 0,
    label: str = "toxic",
    text: ColumnOrName = "text",
    doc_id: str = "doc_id",
) -> ToxicityModel:
    """Train on the documents whose ``label`` is 1, against an unlabelled sample drawn independently of the labels.

    ``prior`` is the fraction of toxic documents in the corpus. It defaults to the positive rate among labelled
    documents, which is the only use of negative labels. Without negative labels, it is estimated from word statistics.

    Both example sets are seeded samples of bounded size. Spark reduces them to the ``max_words`` features most
    predictive of the positives, and only that matrix is collected to the driver.
    ``l1_penalty`` applies to the least significant word; more significant words are penalized less (adaptive lasso).
    """
    doc_labels = labels.select(
        *named(doc_id=F.col(doc_id), toxic=F.col(label).cast("int") == 1)
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    if prior is None:
        prior = doc_labels.agg(F.expr("nullif(avg(int(toxic)), 1)")).first()[0]
    elif not 0 <= prior <= 1:
        raise ValueError("prior has to be a share")

    texts = docs.select(*named(doc_id=F.col(doc_id), text=to_valid_utf8(text))).filter(
        "doc_id IS NOT NULL"
    )
    toxic_ids = (
        doc_labels.filter("toxic")
        .select("doc_id")
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    positives = seeded_sample(materialize(toxic_ids), max_positives, seed)
    examples = _build_training_examples(
        texts,
        positives,
        seeded_sample(texts.select("doc_id"), max_unlabelled, seed + 1),
    )

    word_stats = _compute_word_stats(examples)
    prior = _estimate_prior(word_stats) if prior is None else prior
    toxic_word_stats = _select_toxic_words(word_stats, prior, max_words)
    words = toxic_word_stats["word"].to_numpy()
    if not len(words):
        return ToxicityModel(words, np.zeros(0), -np.inf)
    features = apply_in_chunks(
        lambda texts: _lookup_vocabulary_indices(texts, words),
        F.col("text"),
        "array<int>",
    )
    matrix = (
        examples.select(features.alias("known"), "positive", "unlabelled", "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    weights, bias = fit_positive_unlabelled(
        *flatten_numbers(matrix["known"].combine_chunks()),
        matrix["positive"].to_numpy(),
        matrix["unlabelled"].to_numpy(),
        prior=prior,
        start=_DECISIVE_WEIGHT
        * toxic_word_stats["least_precision"].to_numpy().clip(0, 1) ** 2,
        penalties=l1_penalty
        * (_MIN_EVIDENCE / toxic_word_stats["evidence"].to_numpy()) ** 2,
        steps=steps,
    )
    return ToxicityModel(words[weights > 0], weights[weights > 0], bias)


def _build_training_examples(
    texts: DataFrame, positives: DataFrame, unlabelled: DataFrame
) -> DataFrame:
    """Return the sampled documents, deduplicated by MinHash and by id.

    Near-duplicates usually share the MinHash of their five-word shingles. Only one example is kept per MinHash;
    otherwise every harmless word in a heavily duplicated toxic text would look toxic.
    """
    sampled_ids = positives.withColumn("positive", F.lit(True)).union(
        unlabelled.withColumn("positive", F.lit(False))
    )
    membership = sampled_ids.groupBy("doc_id").agg(
        *named(positive="any(positive)", unlabelled="any(NOT positive)")
    )
    dedup_cols = {
        "min_hash": apply_in_chunks(_compute_min_hashes, F.col("text"), "long"),
        "serial": F.monotonically_increasing_id(),
    }
    sample = materialize(
        texts.join(F.broadcast(membership), "doc_id").withColumns(dedup_cols)
    )
    deduped_by_hash = sample.groupBy("min_hash").agg(
        F.expr("max(struct(xxhash64(doc_id), doc_id, serial)) AS kept")
    )
    deduped_by_id = deduped_by_hash.groupBy("kept.doc_id").agg(
        F.max_by("kept.serial", "min_hash").alias("serial")
    )
    return sample.join(
        F.broadcast(materialize(deduped_by_id.select("serial"))), "serial"
    )


def _compute_word_stats(examples: DataFrame) -> DataFrame:
    """Compute document frequencies per ``word``: positive (``seen``), unlabelled (``usual``), ``expected`` positive."""
    num_positive, num_unlabelled = examples.agg(
        F.count_if("positive"), F.count_if("unlabelled")
    ).first()
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "word long, seen long, usual long"
    )
    counts = partial_counts.groupBy("word").agg(
        *named(seen="sum(seen)", usual="sum(usual)")
    )
    return counts.withColumn(
        "expected", (F.col("usual") + 1) * (max(num_positive, 1) / (num_unlabelled + 1))
    )


def _estimate_prior(word_stats: DataFrame) -> float:
    """Estimate the toxic class prior by best-bin estimation (Garg et al., 2021). Return 0 if no word qualifies.

    The ratio of a word's corpus rate to its rate among positives is an upper bound on the prior, and is exact if the
    word occurs only in toxic documents. The estimate is the ratio with the lowest upper confidence bound.
    """
    upper_bound = F.expr(
        "try_divide(expected * (1 + 2 / sqrt(usual + 1)), seen - 2 * sqrt(seen))"
    )
    best_ratio = F.min_by(F.expr("expected / seen"), F.struct(upper_bound, "word"))
    return (
        word_stats.filter(upper_bound.between(0, 1)).agg(best_ratio).first()[0] or 0.0
    )


def _select_toxic_words(
    word_stats: DataFrame, prior: float, max_words: int
) -> pa.Table:
    """Select the top words with P(toxic | word) > 0.5 by Bayes' rule, ordered by descending log-likelihood ratio."""
    observed = F.col("seen")
    expected = F.col("expected")
    llr = observed * F.ln(observed / expected) - observed + expected
    candidates = word_stats.filter(
        (observed > expected)
        & (prior * observed > expected / 2)
        & (llr > _MIN_EVIDENCE)
    )
    metrics = named(
        evidence=llr,
        least_precision=prior * (observed - 2 * F.sqrt(observed)) / expected,
    )
    return (
        candidates.select("word", *metrics)
        .orderBy(F.desc("evidence"), "word")
        .limit(max_words)
        .toArrow()
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each lowercased alphanumeric word and its prefix stems, which let unseen inflections match."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    ).cast(pa.string())
    data, offsets = flatten_bytes(pc.binary_join_element_wise(normalized, "", " "))
    boundaries = np.flatnonzero(np.diff(_IS_WORD_BYTE.take(data), prepend=False))
    starts = boundaries[::2]
    ends = boundaries[1::2]
    windows = ByteWindows(data)
    words = hash_to_buckets(
        _WORD_HASH_BITS,
        windows.heads(starts, ends),
        windows.tails(starts, ends),
        ends - starts,
    )
    stems = [
        hash_to_buckets(_WORD_HASH_BITS, windows.heads(starts, ends, width))
        for width in _STEM_BYTES
    ]
    return np.stack(
        [words, *stems], axis=1
    ).ravel(), _HASHES_PER_WORD * starts.searchsorted(offsets)


def _compute_min_hashes(texts: pa.Array) -> pa.Array:
    features, offsets = _hash_words(texts)
    doc_words = np.split(
        features[::_HASHES_PER_WORD], offsets[1:-1] // _HASHES_PER_WORD
    )
    shingles = (
        hash_to_buckets(_WORD_HASH_BITS, *[np.roll(words, lag) for lag in range(5)])
        for words in doc_words
    )
    return pa.array([hashes.min(initial=1 << _WORD_HASH_BITS) for hashes in shingles])


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the positive and unlabelled examples that contain each word, in chunks of a few megabytes."""
    for chunk in (
        batch[group]
        for batch in batches
        for group in iter_row_groups(flatten_bytes(batch["text"])[1], 2 * MEBIBYTE)
    ):
        hashes, offsets = _hash_words(chunk["text"])
        features, row_ids = _with_repeats(hashes, offsets_to_row_ids(offsets))
        words, indices = np.unique(features, return_inverse=True)
        masks = (
            chunk[flag_col].to_numpy(zero_copy_only=False)[row_ids]
            for flag_col in ("positive", "unlabelled")
        )
        positive_counts, unlabelled_counts = (
            np.bincount(indices[mask], minlength=len(words)) for mask in masks
        )
        yield pa.record_batch(
            {"word": words, "seen": positive_counts, "usual": unlabelled_counts}
        )


def _lookup_vocabulary_indices(texts: pa.Array, vocabulary: np.ndarray) -> pa.ListArray:
    """Return each text's ``vocabulary`` indices whose count threshold is met. Out-of-vocabulary words are skipped."""
    hashes, offsets = _hash_words(texts)
    matches = np.flatnonzero(
        pc.is_in(hashes, pa.array(vocabulary // len(_COUNT_THRESHOLDS))).to_numpy(
            zero_copy_only=False
        )
    )
    features, row_ids = _with_repeats(
        hashes[matches], offsets.searchsorted(matches, side="right") - 1
    )
    indices = pc.index_in(features, pa.array(vocabulary)).fill_null(-1).to_numpy()
    return to_list_array(
        indices[indices >= 0],
        row_ids[indices >= 0].searchsorted(np.arange(len(texts) + 1)),
    )


def _with_repeats(
    hashes: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature and row id for each distinct hash in a row and each of the ``_COUNT_THRESHOLDS`` it meets."""
    keys, counts = np.unique(row_ids << _WORD_HASH_BITS | hashes, return_counts=True)
    key_idx, threshold_idx = np.nonzero(counts[:, None] >= _COUNT_THRESHOLDS)
    row_ids, word_hashes = np.divmod(keys[key_idx], 1 << _WORD_HASH_BITS)
    return word_hashes * len(_COUNT_THRESHOLDS) + threshold_idx, row_ids
