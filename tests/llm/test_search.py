import math

import numpy as np
import pytest

from rillway.llm import queries
from rillway.llm.ball_tree import NO_ID, BallTree, TopKResults
from rillway.llm.search import quantize, top_k_by_inner_product
from tests.comparing import query_duckdb, assert_rows_equal, collect_rows
from tests.llm.corpora import documents


def brute_force_search(
    ids: np.ndarray, vectors: np.ndarray, query_mask: np.ndarray, k: int
) -> list[tuple]:
    results = []
    for query_id, query in zip(
        ids[query_mask].tolist(), vectors[query_mask], strict=True
    ):
        candidate_mask = ids != query_id
        scored = zip(
            (-vectors[candidate_mask] @ query).tolist(),
            ids[candidate_mask].tolist(),
            strict=True,
        )
        results += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scored)[:k], 1)
        ]
    return results


def test_prunes_most_clustered_vectors_and_more_with_score_threshold():
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(40, 16)).repeat(200, axis=0) * 100
        + rng.normal(size=(8000, 16)) * 3
    ).astype(int)
    tree = BallTree(np.arange(8000), vectors, leaf_size=32)
    query_vectors = vectors[::100]
    top_k = TopKResults(3, np.full(80, -NO_ID), np.full(80, NO_ID))
    num_products = tree.search(query_vectors, top_k)
    assert (
        top_k.scores == np.sort(query_vectors @ vectors.T)[:, :-4:-1]
    ).all() and num_products < 0.3 * 80 * 8000

    high_threshold_top_k = TopKResults(3, 3 * top_k.scores[:, 0], np.full(80, NO_ID))
    assert (
        tree.search(query_vectors, high_threshold_top_k) < num_products / 4
        and not high_threshold_top_k.found.any()
    )


@pytest.mark.parametrize("scale", [1, 2**27 + 1])
def test_sharded_search_is_exact_with_ties_and_skew(spark, scale):
    vectors = np.random.default_rng(1).integers(-3, 4, (900, 4)) * scale
    vectors[::3] = vectors[0]
    ids = np.random.default_rng(2).permutation(900)
    rows = list(zip(ids.tolist(), vectors.tolist(), strict=True))
    embeddings = documents(spark, rows, "vec_id long, embedding array<long>")
    query_vectors = embeddings.filter("vec_id % 20 = 0")
    result = top_k_by_inner_product(
        query_vectors, embeddings, 7, exclude_own_id=True, shard_size=50, block_size=20
    )
    assert_rows_equal(result, brute_force_search(ids, vectors, ids % 20 == 0, 7))


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [-0.5]),
        (3, []),
        (4, [0.0, 1.0]),
        (4, [0.0, 1.0]),
    ]
    embeddings = documents(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    expected = [
        (1, 1, 1, 5.0),
        (1, 2, 4, 2.0),
        (1, 3, 4, 2.0),
        (1, 4, 3, 0.0),
        (1, 5, 2, -0.5),
    ]
    assert_rows_equal(
        top_k_by_inner_product(
            embeddings.filter("vec_id NOT IN (2, 3, 4)"), embeddings, 9
        ),
        expected,
    )

    quantized = embeddings.withColumn("embedding", quantize("embedding", 3))
    result = top_k_by_inner_product(
        quantized.filter("vec_id >= 4"), quantized, 9, exclude_own_id=True
    )
    assert_rows_equal(result, [(4, 1, 1, 18), (4, 2, 2, 0), (4, 3, 3, 0)])
    assert top_k_by_inner_product(embeddings, embeddings.limit(0), 2).isEmpty()
    assert top_k_by_inner_product(embeddings.limit(0), embeddings, 2).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_rows(
        query_duckdb("SELECT vec_id, embedding FROM embeddings", small_dir)
    )
    ids, vectors = map(np.array, zip(*rows, strict=True))
    expected = brute_force_search(
        ids, np.floor(256 * vectors).astype(int), ids % 50 == 0, 5
    )
    assert_rows_equal(queries.nearest_embeddings(spark, small_dir), expected)
