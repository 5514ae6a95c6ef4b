"""Hamming distance search over 64-bit fingerprints using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Fingerprints are split into segments. Any pair within the maximum distance is within a much smaller radius in at least
one segment, so it is enough to enumerate that small Hamming ball around each segment, look up the fingerprints indexed
under each value in it, and verify their full distance.

Probes are not shuffled. Flipping a few bits always leaves some half of the segment unchanged, so a segment's table is
sharded by each such half in turn (a *route*), and the flips that preserve that half are probed within the shard's task.
For distance 4, this shuffles 8 copies of each fingerprint instead of 562 probes.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillway.llm.components import union_pairs
from rillway.llm.ragged import lengths_to_offsets, concat_ranges, iter_row_groups
from rillway.plans.sizing import get_shuffle_partitions

TILE_SIZE = 1 << 16
_MAX_SHARDS_PER_ROUTE = 1 << 16
_CANDIDATES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Route:
    """Bit masks for a ``segment``, the half of it used as the shard key (``sharded``), and the ``flips`` to probe."""

    segment: int
    sharded: int
    flips: tuple[int, ...]


def plan_routes(max_distance: int, segments: int) -> list[Route]:
    """Return routes that together cover every flip in each segment's Hamming ball exactly once."""
    if not 0 <= max_distance < 32 or not 1 <= segments <= 64:
        raise ValueError("max_distance has to be 0 to 31, and segments 1 to 64")
    routes = []
    for segment_index, bits in enumerate(
        np.array_split(np.arange(64), segments)[: max_distance + 1]
    ):
        # By the pigeonhole principle, the sum of (radius + 1) over all segments only has to exceed max_distance.
        radius = (max_distance - segment_index) // segments
        pending_flips = [
            _bit_mask(flip)
            for count in range(radius + 1)
            for flip in combinations(bits, count)
        ]
        part_masks = [
            _bit_mask(part) for part in np.array_split(bits, max(2 * radius, 1))
        ]
        for mask in map(sum, combinations(part_masks, max(radius, 1))):
            routes.append(
                Route(
                    _bit_mask(bits),
                    mask,
                    tuple(flip for flip in pending_flips if not flip & mask),
                )
            )
            pending_flips = [flip for flip in pending_flips if flip & mask]
    return routes


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 2,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values that connect all pairs within ``max_distance``.

    Each task returns a spanning forest of its verified pairs, which gives the same connected components without
    emitting every pair in a dense cluster. A shard with more than about ``tile_size`` fingerprints is split into
    blocks, and each task processes one pair of blocks.
    """
    routes = plan_routes(max_distance, segments)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        route = routes[tile["route"][0].as_py()]
        a, b = _find_spanning_edges(
            tile["fingerprint"].to_numpy().view(np.uint64), route, max_distance
        )
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    tiles = _assign_tiles(fingerprints, routes, tile_size).groupBy(
        "route", "shard", "low_block", "high_block"
    )
    return tiles.applyInArrow(find_tile_edges, "a long, b long").distinct()


def _assign_tiles(
    fingerprints: DataFrame, routes: list[Route], tile_size: int
) -> DataFrame:
    target_shards = max(
        get_shuffle_partitions(fingerprints),
        math.ceil(2 * fingerprints.count() / tile_size),
    )
    shard_keys = [
        F.col("fingerprint").bitwiseAND(int(np.uint64(route.sharded).view(np.int64)))
        for route in routes
    ]
    shards = F.array(
        *[
            F.pmod(F.xxhash64(key), F.lit(min(target_shards, _MAX_SHARDS_PER_ROUTE)))
            for key in shard_keys
        ]
    )
    routed = fingerprints.select(
        "fingerprint", F.posexplode(shards).alias("route", "shard")
    )

    # Safe to broadcast: at most one row per route and shard, regardless of the number of fingerprints.
    block_counts = routed.groupBy("route", "shard").agg(
        F.ceil(2 * F.count("*") / tile_size).alias("blocks")
    )
    routed = routed.join(
        F.broadcast(block_counts.filter("blocks > 2")), ["route", "shard"], "left"
    ).fillna({"blocks": 2})
    block_id = F.pmod(F.hash("fingerprint"), F.col("blocks"))
    paired = routed.withColumn(
        "other",
        F.explode(F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block_id)),
    )
    block_pair = F.least(block_id, "other").alias("low_block"), F.greatest(
        block_id, "other"
    ).alias("high_block")
    return paired.select("route", "shard", *block_pair, "fingerprint")


def _find_spanning_edges(
    fingerprints: np.ndarray, route: Route, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    fingerprints = fingerprints[
        np.lexsort((fingerprints, fingerprints & np.uint64(route.segment)))
    ]
    segment_keys = fingerprints & np.uint64(route.segment)
    bucket_ends = np.searchsorted(segment_keys, segment_keys, side="right")
    roots = np.arange(len(segment_keys))
    for flip in route.flips:
        probes = segment_keys ^ np.uint64(flip)
        # Probe forward only, so each pair is found once.
        probe_rows = np.flatnonzero(
            (probes >= segment_keys) & (probes <= segment_keys[-1])
        )
        bucket_starts = np.searchsorted(segment_keys, probes[probe_rows])
        has_match = segment_keys[bucket_starts] == probes[probe_rows]
        probe_rows = probe_rows[has_match]
        bucket_starts = bucket_starts[has_match]
        starts = np.maximum(bucket_starts, probe_rows + 1)
        counts = bucket_ends[bucket_starts] - starts
        for batch in iter_row_groups(lengths_to_offsets(counts), _CANDIDATES_PER_BATCH):
            a = np.repeat(probe_rows[batch], counts[batch])
            b = concat_ranges(starts[batch], counts[batch])
            within_distance = (
                np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= max_distance
            )
            union_pairs(roots, a[within_distance], b[within_distance])
    is_non_root = roots != np.arange(len(segment_keys))
    return fingerprints[roots[is_non_root]], fingerprints[is_non_root]


def _bit_mask(bits: tuple | np.ndarray) -> int:
    return sum(1 << int(bit) for bit in bits)
