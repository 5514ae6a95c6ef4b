from collections import Counter

import pytest

from rillway.llm import queries
from rillway.llm.mixing import assign_cyclic_weights, plan_mixture, water_fill
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import LONG_TEXT, documents, get_executed_plan, generate_text
from tests.sessions import table

SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    ("budget_ratio", "targets"),
    [
        (0.1, [5, 2.5, 2.5, 0]),
        (1.0, [20, 40, 40, 0]),
        (1.5, [20, 40, 90, 0]),
        (9.0, [20, 40, 140, 0]),
    ],
)
def test_water_fill_redistributes_excess_within_source_caps(
    spark, budget_ratio, targets
):
    rows = [("a", 10, 2.0), ("b", 20, 1.0), ("c", 70, 1.0), ("d", 0, 3.0)]
    allocations = water_fill(
        table(spark, "source string, source_size long, weight double", rows),
        budget_ratio,
        2,
    )
    assert_rows_equal(
        allocations.select("source", "target"),
        zip("abcd", map(float, targets), strict=True),
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [(1, "", source) for source in (None, "b", "B", "￿", "\U00010000", "b")],
        SCHEMA,
    )
    expected = [("B", 5.0), ("b", 2.0), ("￿", 1.0), ("\U00010000", 5.0), (None, 2.0)]
    assert_rows_equal(assign_cyclic_weights(docs, (5, 2, 1)), expected)


def test_sampled_size_is_within_half_a_document_of_source_target(spark, either_plan):
    rows = [
        (n, generate_text(n, 1 + n % 20), ["hot", "hot", "hot", "rare", None][n % 5])
        for n in range(5000)
    ]
    docs = documents(spark, rows, SCHEMA)
    weights = {"hot": 1, "rare": 5, None: 1}
    mixture = plan_mixture(docs, weights, budget_ratio=1.2, max_epochs=2.5)
    report = mixture.report().toPandas()
    for _, source_report in report.groupby("source", dropna=False):
        assert abs(source_report["taken"].sum() - source_report["target"].iloc[0]) <= 10
        assert source_report["repeats"].max() - source_report["repeats"].min() == 1

    repeats = +Counter(dict(zip(report["doc_id"], report["repeats"], strict=True)))
    resampled = plan_mixture(
        docs.repartition(7), weights, budget_ratio=1.2, max_epochs=2.5
    ).documents()
    assert (
        resampled.dtypes == docs.dtypes
        and Counter(resampled.select("doc_id").toArrow()["doc_id"].to_pylist())
        == repeats
    )


def test_sampling_depends_on_seed_and_avoids_shuffling_text(spark):
    docs = table(spark, SCHEMA, [(n, "word", "only") for n in range(100)])
    first, second = (
        plan_mixture(docs, {"only": 1}, budget_ratio=0.5, seed=seed).documents()
        for seed in (1, 2)
    )
    assert first.count() == second.count() == 50 and set(collect_rows(first)) != set(
        collect_rows(second)
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(first)


def test_handles_edge_case_rows(spark):
    rows = [(1, None, "a"), (2, "x y", "a"), (2, "x y", "a"), (None, LONG_TEXT, "a")]
    rows += [(3, "", "blank"), (4, "z", "unnamed")]
    report = plan_mixture(
        documents(spark, rows, SCHEMA),
        {"a": 1, "blank": 1},
        budget_ratio=5,
        max_epochs=2,
    ).report()
    expected = [
        (1, 0, 2),
        (2, 2, 2),
        (2, 2, 2),
        (None, 250_000, 2),
        (3, 0, 0),
        (4, 1, 0),
    ]
    assert_rows_equal(report.select("doc_id", "size", "repeats"), expected)


def test_empty_input_returns_no_rows(spark):
    mixture = queries.plan_training_mixture(documents(spark, [], SCHEMA))
    assert mixture.report().isEmpty() and mixture.documents().isEmpty()


def test_query_allocates_full_budget_within_two_epochs(spark, small_dir):
    report = queries.mixed_sources(spark, small_dir).toPandas()
    sources = report.groupby("source").agg(
        {"target": "first", "source_size": "first", "taken": "sum", "size": "max"}
    )
    assert sources["target"].sum() == pytest.approx(1.5 * report["size"].sum())
    assert (report["taken"] <= 2 * report["size"]).all()
    assert (abs(sources["taken"] - sources["target"]) <= sources["size"] / 2).all()
    target_per_weight = sources["target"] / [
        (5, 2, 1)[i % 3] for i in range(len(sources))
    ]
    below_cap = sources["target"] < 2 * sources["source_size"]
    assert target_per_weight[below_cap].to_numpy() == pytest.approx(
        target_per_weight.max()
    )
