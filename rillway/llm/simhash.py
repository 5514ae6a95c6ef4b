"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Two documents share an edge if the Hamming distance between their fingerprints is at most ``max_distance``, and each
connected component is a group. Fingerprints are deduplicated before the search, so exact copies cost only one entry.

Null, empty and blank texts have fingerprint zero, which is matched like any other. Duplicate rows share a group.
A group's ``component_id`` is null only if all of its ids are null.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rillway.functions.columns import ColumnOrName, named
from rillway.llm.bloom import BloomFilter
from rillway.llm.columns import apply_in_chunks, deduplicate_by_key, text_or_empty
from rillway.llm.components import EDGES_PER_TASK, connected_components
from rillway.llm.hamming import TILE_SIZE, find_hamming_edges
from rillway.plans.lineage import materialize
from rillway.plans.sizing import ensure_parallelism
from rillway.plans.skew import skew_join

# Long texts are hashed in chunks that end on a word boundary.
_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


@dataclass(frozen=True)
class SimHash:
    """Near-duplicate detector.

    ``shingle_words``, ``max_distance`` and ``seed`` determine the groups. The other settings only control how the
    work is partitioned; see ``find_hamming_edges``.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    segments: int = 2
    tile_size: int = TILE_SIZE
    links_per_task: int = EDGES_PER_TASK

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute a 64-bit fingerprint of the bits set in more than half of the text's XXH64 shingle hashes.

        A shingle is ``shingle_words`` consecutive words, or all words of a shorter text, joined by spaces and with
        ASCII letters lowercased. Words are split on ASCII whitespace.
        """
        compute = partial(
            _compute_fingerprints, shingle_words=self.shingle_words, seed=self.seed
        )
        return apply_in_chunks(compute, text_or_empty(text).cast("binary"), "long")

    def near_duplicates(
        self, docs: DataFrame, *, text: ColumnOrName = "text", doc_id: str = "doc_id"
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` (its group's min id) and ``group_size``."""
        doc_fingerprints = self._members(docs, text, doc_id)
        joined = skew_join(
            doc_fingerprints, self._groups(doc_fingerprints), ["fingerprint"]
        )
        return joined.select("doc_id", "fingerprint", "component_id", "group_size")

    def drop_near_duplicates(
        self, docs: DataFrame, *, text: ColumnOrName = "text", doc_id: str = "doc_id"
    ) -> DataFrame:
        """Keep the row with the smallest id in each group, unchanged. Texts with no near duplicate aren't shuffled."""
        doc_fingerprints = self._members(docs, text, doc_id)
        groups = self._groups(doc_fingerprints)
        duplicates = skew_join(
            doc_fingerprints,
            groups.filter("group_size > 1").select("fingerprint"),
            ["fingerprint"],
        )
        candidates, unique_docs = BloomFilter.of_all(
            duplicates, F.xxhash64("doc_id")
        ).split(docs, F.xxhash64(doc_id))

        fingerprinted = candidates.select(
            *named(
                row=F.struct("*"),
                doc_id=F.col(doc_id),
                fingerprint=self.fingerprint(text),
            )
        )
        deduplicated = deduplicate_by_key(
            fingerprinted, F.col("fingerprint"), F.bitwise_not("doc_id")
        )
        fingerprints_to_drop = groups.filter("fingerprint != leader").select(
            "fingerprint"
        )
        return unique_docs.union(
            deduplicated.join(fingerprints_to_drop, "fingerprint", "left_anti").select(
                "row.*"
            )
        )

    def _members(self, docs: DataFrame, text: ColumnOrName, doc_id: str) -> DataFrame:
        return materialize(
            ensure_parallelism(docs).select(
                *named(doc_id=F.col(doc_id), fingerprint=self.fingerprint(text))
            )
        )

    def _groups(self, doc_fingerprints: DataFrame) -> DataFrame:
        """Return each distinct fingerprint with its group's smallest id, size and ``leader`` (that id's fingerprint)."""
        distinct = materialize(
            doc_fingerprints.groupBy("fingerprint").agg(
                *named(first="min(doc_id)", copies="count(*)")
            )
        )
        edges = find_hamming_edges(
            distinct.select("fingerprint"),
            self.max_distance,
            self.segments,
            self.tile_size,
        )
        labels = connected_components(materialize(edges), self.links_per_task).toDF(
            "fingerprint", "label"
        )
        labelled = materialize(distinct.join(labels, "fingerprint", "left"))

        connected = labelled.filter("label IS NOT NULL")
        isolated = labelled.filter("label IS NULL")
        representative_expr = (
            "min_by(fingerprint, struct(isnull(first), first, fingerprint))"
        )
        component_stats = connected.groupBy("label").agg(
            *named(
                component_id="min(first)",
                group_size="sum(copies)",
                leader=representative_expr,
            )
        )
        connected_groups = skew_join(
            connected.select("fingerprint", "label"),
            materialize(component_stats),
            ["label"],
        ).drop("label")
        isolated_groups = isolated.select(
            "fingerprint",
            *named(component_id="first", group_size="copies", leader="fingerprint")
        )
        return connected_groups.unionByName(isolated_groups)


def _compute_fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> pa.Array:
    bit_votes = np.zeros((len(texts), 64), np.int64)
    for votes, text in zip(bit_votes, texts.to_pylist(), strict=True):
        for shingles in _iter_shingles(text, shingle_words):
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), "<u8")
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return pa.array(np.packbits(bit_votes > 0, bitorder="little").view("<i8"))


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    words: list[bytes] = []
    too_short = True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words = (
            words[max(len(words) - shingle_words + 1, 0) :] + chunk[0].lower().split()
        )
        too_short &= len(words) < shingle_words
        yield map(
            b" ".join,
            zip(*[words[offset:] for offset in range(shingle_words)], strict=False),
        )
    if words and too_short:
        yield [b" ".join(words)]
