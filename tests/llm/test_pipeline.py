from collections import Counter

import corpus_pipeline
from rillway.plans.lineage import materialize
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.corpora import LONG_TEXT, documents, generate_text
from tests.sessions import table

SCHEMA = "doc_id long, text string, source string"


def write_tables(spark, data_dir, rows, labels):
    documents(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # "zarquon" is a synthetic toxic term.
    texts = [(n, generate_text(n) + " zarquon" * (n % 5 == 0)) for n in range(300)]
    texts += [
        (300, generate_text(1)),
        (301, generate_text(2).upper()),
        (302, LONG_TEXT),
        (303, LONG_TEXT + " more"),
    ]
    texts += [
        (304, None),
        (305, ""),
        (306, " "),
        (3, generate_text(3)),
        (None, generate_text(999)),
    ]
    rows = [(n, text, ["a", "b", None][(n or 0) % 3]) for n, text in texts]
    write_tables(spark, tmp_path, rows, [(n, int(n % 5 == 0)) for n in range(200)])

    docs = input_docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    id_counts = [Counter(n for n, _ in texts)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        id_counts.append(Counter(n for (n,) in collect_rows(docs.select("doc_id"))))
    dropped_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts[:3], id_counts[1:], strict=False)
    ]
    assert dropped_ids == [list(range(0, 300, 5)), [1, 3, 304], [301, 303, 306]]
    assert (
        id_counts[4].keys() <= id_counts[3].keys() and max(id_counts[4].values()) == 2
    )

    encoded = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "decoded_sha256"
    )
    assert_rows_equal(
        encoded,
        collect_rows(docs.selectExpr("doc_id", "sha2(coalesce(text, ''), 256)")),
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
