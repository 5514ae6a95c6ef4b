import math
import random
import re
from itertools import combinations

import pytest
import xxhash

from rillway.llm import queries
from rillway.llm.components import connected_components
from rillway.llm.hamming import find_hamming_edges, plan_routes
from rillway.llm.simhash import SimHash
from rillway.plans.lineage import materialize
from tests.comparing import query_duckdb, assert_rows_equal, collect_rows
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_TEXTS, documents, generate_text
from tests.sessions import table


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_columns = zip(*[f"{value:064b}" for value in hashes], strict=True)
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(hashes))) for column in bit_columns
        ),
        2,
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def find_pairs_within_distance(values, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(set(values), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Two\x0bWORDS",
        "a b c d",
        "a b c d e",
        "x y z w " * 9,
        " " * 70_000 + "late words",
        "É é",
    ]
    result = documents(spark, list(enumerate(texts))).select(
        "doc_id", SimHash().fingerprint("text")
    )
    assert {doc_id: value % 2**64 for doc_id, value in collect_rows(result)} == dict(
        enumerate(map(fingerprint, texts))
    )


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 2), (3, 4), (4, 2), (4, 3), (7, 3)]
)
def test_routes_cover_each_hamming_ball_without_duplicates(distance, segments):
    radii = []
    for segment in {route.segment for route in plan_routes(distance, segments)}:
        flips = [
            flip
            for route in plan_routes(distance, segments)
            if route.segment == segment
            for flip in route.flips
        ]
        radii.append(max(flip.bit_count() for flip in flips))
        assert (
            len(flips)
            == len(set(flips))
            == sum(math.comb(segment.bit_count(), n) for n in range(radii[-1] + 1))
        )
    assert sum(radius + 1 for radius in radii) == distance + 1


@pytest.mark.parametrize(
    ("distance", "segments", "tile_size"), [(4, 2, 10_000), (4, 2, 60), (6, 4, 60)]
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, distance, segments, tile_size
):
    rng, values = random.Random(1), set()
    for cluster_size in [400, 30, 30, *[3] * 100]:
        centre, variable_bits = rng.getrandbits(64), rng.sample(range(64), 14)
        values |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 6)))
            for _ in range(cluster_size)
        }
    values = [value - 2**63 for value in values]
    fingerprints = table(spark, "fingerprint long", [(value,) for value in values])
    edges = collect_rows(
        find_hamming_edges(fingerprints, distance, segments, tile_size)
    )
    assert find_connected_components(values, edges) == find_connected_components(
        values, find_pairs_within_distance(values, distance)
    )
    assert len(edges) < len(find_pairs_within_distance(values, distance)) / 2


@pytest.mark.parametrize("links_per_task", [12, 1000])
def test_connected_components_of_chain_star_and_pair_graphs(
    spark, hot_keys_split, links_per_task
):
    edges = (
        [(n, n + 1) for n in range(40)]
        + [(n, 500) for n in range(100, 150)]
        + [(-1, -2), (700, 701), (701, 700)]
    )
    labels = collect_rows(
        connected_components(
            materialize(table(spark, "a long, b long", edges)), links_per_task
        )
    )
    nodes = {node for edge in edges for node in edge}
    assert len(labels) == len(nodes) and find_connected_components(
        nodes, labels
    ) == find_connected_components(nodes, edges)
    assert len({label for _, label in labels}) == 4


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        (5, None),
        (3, ""),
        (4, " \n"),
        (8, LONG_TEXT),
        (7, LONG_TEXT + " more"),
        (None, LONG_TEXT),
        (None, generate_text(1)),
        (9, generate_text(2)),
        (9, generate_text(2)),
        (9, generate_text(3)),
        (10, generate_text(4)),
        (11, generate_text(4).upper()),
    ]
    docs = documents(spark, rows)
    expected_groups = [
        (5, 3, 3),
        (3, 3, 3),
        (4, 3, 3),
        (8, 7, 3),
        (7, 7, 3),
        (None, 7, 3),
        (None, None, 1),
    ]
    expected_groups += [(9, 9, 2), (9, 9, 2), (9, 9, 1), (10, 10, 2), (11, 10, 2)]
    assert_rows_equal(
        SimHash().near_duplicates(docs).drop("fingerprint"), expected_groups
    )
    deduplicated = SimHash().drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(
        deduplicated.select("doc_id", "text"), [rows[i] for i in (1, 4, 6, 7, 9, 10)]
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        SimHash().near_duplicates(docs).isEmpty()
        and SimHash().drop_near_duplicates(docs).isEmpty()
    )


def test_query_matches_brute_force(spark, small_dir):
    texts = collect_rows(query_duckdb("SELECT doc_id, text FROM documents", small_dir))
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts}
    expected = []
    for component in find_connected_components(
        fingerprints.values(), find_pairs_within_distance(fingerprints.values(), 4)
    ):
        member_ids = [
            doc_id for doc_id, value in fingerprints.items() if value in component
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(member_ids), len(member_ids))
            for doc_id in member_ids
        ]
    assert_rows_equal(queries.near_duplicate_groups(spark, small_dir), expected)
    deduplicated = queries.SIMHASH.drop_near_duplicates(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    assert_rows_equal(deduplicated.select("doc_id"), {(row[2],) for row in expected})
