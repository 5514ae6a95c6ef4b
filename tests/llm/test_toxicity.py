import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillway.llm import queries
from rillway.llm.positive_unlabelled import risk_gradient, sigmoid
from rillway.llm.toxicity import train_toxicity_model
from tests.comparing import query_duckdb, assert_rows_equal, collect_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_TEXTS, documents, generate_text
from tests.sessions import table

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic toxic terms.
INSULTS = ["Zarquon", "frjopwit", "vogony", "gyxwhelp"]


def make_document_text(doc_id: int) -> str:
    return generate_text(doc_id) + (
        f" {INSULTS[doc_id // 5 % 4]}!" if doc_id % 5 == 0 else ""
    )


@pytest.fixture(scope="module")
def model(spark):
    """Train a model on a corpus in which a fifth of the documents are toxic.

    A third of the toxic documents are labelled positive, and one of those has many near-duplicates.
    """
    near_duplicates = [
        (5000 + n, f"{make_document_text(0)} bystander {n % 7}") for n in range(300)
    ]
    edge_case_rows = [
        (None, "no id"),
        (3, "id taken"),
        (3, "id taken"),
        *enumerate(EDGE_CASE_TEXTS, 6000),
    ]
    positive_labels = [(n, 1) for n in [*range(0, 2000, 15), *range(5000, 5300, 3)]]
    labels = table(
        spark,
        LABEL_SCHEMA,
        [*positive_labels, (0, 1), (15, 0), (1, None), (None, 1), (9999, 1)],
    )
    docs = documents(
        spark,
        [(n, make_document_text(n)) for n in range(2000)]
        + near_duplicates
        + edge_case_rows,
    )
    return train_toxicity_model(docs, labels, prior=0.2)


@pytest.mark.parametrize("memorised", [False, True])
def test_non_negative_risk_gradient_matches_finite_differences(memorised):
    positive = np.array([0.5, 0.5, 0, 0])
    unlabelled = np.array([0, 0, 0.5, 0.5])
    logits = np.array([3.0, 2.0, -3.0, -4.0] if memorised else [0.5, -1.0, 1.0, -0.5])

    def objective(x: np.ndarray) -> float:
        negative_risk = unlabelled @ sigmoid(x) - 0.3 * positive @ sigmoid(x)
        assert (negative_risk < 0) == memorised
        return (
            -negative_risk
            if memorised
            else 0.3 * positive @ sigmoid(-x) + negative_risk
        )

    numerical_gradient = [
        (objective(logits + step) - objective(logits - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert risk_gradient(logits, positive, unlabelled, 0.3) == pytest.approx(
        numerical_gradient, abs=1e-8
    )


def test_classifies_unseen_documents_with_mostly_unlabelled_positives(spark, model):
    docs = documents(spark, [(n, make_document_text(n)) for n in range(2000, 2500)])
    filtered = model.drop_toxic(docs, 0.7)
    assert filtered.dtypes == docs.dtypes
    assert_rows_equal(
        filtered.select("doc_id"), [(n,) for n in range(2000, 2500) if n % 5]
    )


def test_trains_on_positive_labels_without_class_prior(spark):
    # "football" is a benign word that appears in all toxic texts and a quarter of the non-toxic ones.
    rows = [(n, make_document_text(n) + " football" * (n % 5 < 2)) for n in range(2500)]
    positive_labels = table(spark, LABEL_SCHEMA, [(n, 1) for n in range(0, 2000, 15)])
    filtered = train_toxicity_model(
        documents(spark, rows[:2000]), positive_labels
    ).drop_toxic(documents(spark, rows[2000:]), 0.7)
    assert_rows_equal(
        filtered.select("doc_id"), [(n,) for n in range(2000, 2500) if n % 5]
    )


def test_classification_depends_on_term_frequency(spark):
    rows = [
        (n, generate_text(n) + " pig" * (4 if n % 5 == 0 else 1)) for n in range(1250)
    ]
    positive_labels = table(spark, LABEL_SCHEMA, [(n, 1) for n in range(0, 1000, 15)])
    frequency_model = train_toxicity_model(
        documents(spark, rows[:1000]), positive_labels, prior=0.2
    )
    filtered = frequency_model.drop_toxic(documents(spark, rows[1000:]), 0.7)
    assert_rows_equal(
        filtered.select("doc_id"), [(n,) for n in range(1000, 1250) if n % 5]
    )


def test_scores_edge_case_texts_without_truncation(spark, model):
    clean = [*EDGE_CASE_TEXTS, generate_text(0) + " bystander"]
    toxic = [LONG_TEXT + " “ZARQUON”", "vogony"]
    scores = dict(
        collect_rows(
            documents(spark, list(enumerate(clean + toxic))).select(
                "doc_id", model.score()
            )
        )
    )
    assert [0.7 <= scores[n] <= 1 for n in sorted(scores)] == [False] * len(clean) + [
        True
    ] * len(toxic)
    assert 0 <= scores[0] == scores[1] == min(scores.values())


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "some words")]])
def test_scores_are_zero_without_usable_training_data(spark, rows):
    docs = documents(spark, rows)
    model = train_toxicity_model(
        docs, table(spark, LABEL_SCHEMA, [(1, 1), (2, 0)][: len(rows)])
    )
    assert collect_rows(docs.select(model.score())) == [(0.0,)] * len(rows)


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    scored = collect_rows(queries.toxicity_scores(spark, small_dir))
    assert all(
        row[1] == (zlib.crc32(b"%d" % row[0]) % 3 == 1) and row[3] == (row[2] >= 0.7)
        for row in scored
    )
    labels = dict(
        collect_rows(query_duckdb("SELECT doc_id, toxic FROM labels", small_dir))
    )
    eval_pairs = [
        (predicted, labels[doc_id])
        for doc_id, held_out, _, predicted in scored
        if held_out and doc_id in labels
    ]
    assert eval_pairs.count((1, 0)) <= 1 and eval_pairs.count(
        (1, 1)
    ) >= eval_pairs.count((0, 1))

    flipped = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    flipped_labels = spark.read.parquet(f"{small_dir}/labels.parquet").withColumn(
        "toxic", flipped
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), scored)
