"""Write a corpus as bit-packed token ids sorted by document id, and read it back.

A corpus is a directory of shards in the ``token_shards`` format, plus a Parquet ``manifest`` with one row per shard.
Each task attempt writes its shard under a unique file name, and Spark only commits the manifest rows of successful
attempts, so partial files left by a lost executor are never read.

A null text is encoded as just the end token. Null document ids sort first. Rows with duplicate ids are all written,
ordered by text hash. An empty input produces an empty manifest. Other columns are not stored.
"""

import os
import uuid
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from rillway.functions.columns import ColumnOrName, named
from rillway.llm.columns import to_valid_utf8
from rillway.llm.plain_words import (
    is_normalized,
    build_whitespace_tokenizer,
    split_plain_words,
    get_word_end_ids,
)
from rillway.llm.ragged import (
    to_list_array,
    flatten_bytes,
    flatten_numbers,
    iter_row_groups,
)
from rillway.llm.token_ids import EncodingCache, ids_to_arrow, ids_type
from rillway.llm.token_shards import ShardReader, ShardWriter, required_bits
from rillway.plans.sizing import MEBIBYTE
from rillway.sources.filesystem import FileSystem

_MANIFEST_SCHEMA = "shard int, file string, documents long, ids long"
_TEXT_BYTES_PER_BLOCK = 4 * MEBIBYTE
_TEXT_BYTES_PER_CALL = 4096


class TextEncoder:
    """Wraps a ``tokenizers`` tokenizer. Adds no special tokens, and encodes any in the input as plain text.

    Use ``by_word`` only with tokenizers that discard whitespace and encode each word independently. Each distinct word
    is then encoded once per task, which produces the same ids several times faster. See also ``plain_words``.
    """

    def __init__(self, path: str, by_word: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self.largest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())
        self._word_ends = get_word_end_ids(self._definition) if by_word else None
        encode = self._encode_words if self._word_ends is None else self._encode_pieces
        self._words = EncodingCache(encode) if by_word else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize ``texts`` and return the flattened token ids and per-text offsets."""
        if not self._words:
            ids = (_ids(self._tokenizer, text) for text in texts.to_pylist())
            return flatten_numbers(pa.array(ids, pa.list_(pa.int32())))
        # Distinct words are split once per call; only the smaller set of pieces is cached across calls.
        cache = (
            self._words
            if self._word_ends is None
            else EncodingCache(self._split_and_encode)
        )
        return cache.encode(pc.ascii_split_whitespace(texts))

    def _split_and_encode(self, words: pa.Array) -> pa.ListArray:
        return to_list_array(*self._words.encode(split_plain_words(words)))

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode pieces. Normalized ones go directly to the tokenizer model and each yield exactly one word-end id."""
        normalized = is_normalized(pieces)
        ids = _encode_lines(
            build_whitespace_tokenizer(self._tokenizer), pieces.filter(normalized)
        )
        ends = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        encoded = pa.concat_arrays(
            [
                to_list_array(ids, np.append(0, ends)),
                self._encode_words(pieces.filter(~normalized)),
            ]
        )
        return encoded.take(
            np.where(
                normalized, normalized.cumsum(), len(ends) + (~normalized).cumsum()
            )
            - 1
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, splitting on the out-of-vocabulary sentinel id of the newline after each one."""
        ids = _encode_lines(self._tokenizer, words)
        separators = np.flatnonzero(ids > self.largest_id)
        return to_list_array(
            np.delete(ids, separators), np.append(0, separators - np.arange(len(words)))
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        """Build the tokenizer lazily inside the task, because serialization drops its settings."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if self._words:
            tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return tokenizer


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    encoder: TextEncoder,
    *,
    end_id: int,
    shards: int | None = None,
    text: ColumnOrName = "text",
    doc_id: str = "doc_id",
) -> None:
    """Write each document's token ids, followed by ``end_id``, to ``output_dir``.

    ``output_dir`` must not exist yet and must be accessible to both Spark and PyArrow on every node.
    ``shards`` defaults to the number of shuffle partitions.
    """
    hadoop_fs = FileSystem(docs.sparkSession, output_dir)
    if hadoop_fs.exists(output_dir):
        raise FileExistsError(output_dir)
    output_dir, bits = hadoop_fs.qualified(output_dir), required_bits(
        max(encoder.largest_id, end_id)
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"shard-{partition_id:06d}-{uuid.uuid4().hex}.tokens"
        arrow_fs, path = _resolve_filesystem(output_dir)
        arrow_fs.create_dir(path)
        with arrow_fs.open_output_stream(f"{path}/{file_name}") as file:
            writer = ShardWriter(file, bits)
            for batch in chain([first_batch], batches):
                for block in iter_row_groups(
                    flatten_bytes(batch["text"])[1], _TEXT_BYTES_PER_BLOCK
                ):
                    ids, offsets = encoder.encode(batch["text"][block])
                    terminated_ids = np.insert(ids, offsets[1:], end_id)
                    writer.append(
                        batch["doc_id"][block],
                        terminated_ids,
                        offsets + np.arange(len(offsets)),
                    )
            writer.finish()
        manifest_entry = {
            "file": [file_name],
            "documents": [writer.documents],
            "ids": [writer.ids],
        }
        yield pa.record_batch(
            {"shard": pa.array([partition_id], pa.int32()), **manifest_entry}
        )

    df = docs.select(
        *named(doc_id=F.col(doc_id).cast("long"), text=to_valid_utf8(text))
    )
    # The two extra sort keys mitigate skew: a single hot id or duplicated row can still span many shards.
    df = df.withColumns(
        {"contents": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sort_keys = ["doc_id", "contents", "origin"]
    partitioned_df = (
        df.repartitionByRange(shards, *sort_keys)
        if shards
        else df.repartitionByRange(*sort_keys)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*sort_keys).select("doc_id", "text")
    sorted_df.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )


def read_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one row per ``shard``: its ``file``, ``documents`` and ``ids`` counts, and global ``start`` offset."""
    cumulative_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, 0
    )
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{corpus_dir}/manifest")
    return manifest.withColumn(
        "start", F.sum("ids").over(cumulative_window) - F.col("ids")
    )


def read_tokens(
    spark: SparkSession, corpus_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: its ``doc_id``, global ``start`` offset, ``n_tokens`` and token ``ids``."""
    corpus_dir = FileSystem(spark, corpus_dir).qualified(corpus_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for reader, start in _opened(corpus_dir, batches):
            for doc_ids, ids, offsets in reader.blocks():
                doc_metadata = {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {**doc_metadata, "ids": ids_to_arrow(ids, offsets, as_bytes)}
                )
                start += len(ids)

    schema = f"doc_id long, start long, n_tokens long, ids {ids_type(as_bytes)}"
    return _repartition_by_shard(read_manifest(spark, corpus_dir)).mapInArrow(
        read_shards, schema
    )


def read_token_range(
    spark: SparkSession, corpus_dir: str, start: int, stop: int
) -> DataFrame:
    """Return the token ``ids`` in the global range ``[start, stop)``, one row per shard with its ``start`` offset."""
    corpus_dir = FileSystem(spark, corpus_dir).qualified(corpus_dir)

    def read_shard_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for reader, offset in _opened(corpus_dir, batches):
            ids = reader.ids(start - offset, stop - offset)
            yield pa.record_batch(
                {
                    "start": [max(start, offset)],
                    "ids": to_list_array(ids, np.array([0, len(ids)])),
                }
            )

    overlapping = read_manifest(spark, corpus_dir).filter(
        (F.col("start") < stop) & (F.col("start") + F.col("ids") > start)
    )
    return _repartition_by_shard(overlapping).mapInArrow(
        read_shard_ranges, "start long, ids array<int>"
    )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _encode_lines(tokenizer: Tokenizer, words: pa.Array) -> np.ndarray:
    """Encode words in batches, with a newline after each word, and return the flattened token ids."""
    offsets = np.array(
        [
            0,
            *(
                group.stop
                for group in iter_row_groups(
                    flatten_bytes(words)[1], _TEXT_BYTES_PER_CALL
                )
            ),
        ]
    )
    chunks = pc.binary_join(to_list_array(words, offsets), "\n").to_pylist()
    return np.fromiter(
        chain.from_iterable(_ids(tokenizer, f"{chunk}\n") for chunk in chunks), np.int32
    )


def _repartition_by_shard(manifest: DataFrame) -> DataFrame:
    return manifest.repartition(max(manifest.count(), 1))


def _opened(
    corpus_dir: str, manifest_batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[ShardReader, int]]:
    arrow_fs, path = _resolve_filesystem(corpus_dir)
    for shard in chain.from_iterable(batch.to_pylist() for batch in manifest_batches):
        with arrow_fs.open_input_file(f"{path}/{shard['file']}") as file:
            yield ShardReader(file), shard["start"]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)
