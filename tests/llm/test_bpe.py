import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rillway.llm import queries
from rillway.llm.bpe import SPLIT_PATTERN, BytePairCodec
from rillway.llm.pre_tokens import pre_tokenize
from rillway.llm.rank_queue import RankQueue
from rillway.llm.token_ids import tokenizer_path
from tests.comparing import query_duckdb, assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents


def build_reference_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.lists(st.lists(st.integers(0, 299_999), max_size=20), max_size=8))
def test_rank_queue_always_pops_lowest_rank(rank_batches):
    queue, pending_ranks = RankQueue(300_000), []
    for ranks in rank_batches:
        queue.push(np.array(ranks), np.array(ranks) + 1)
        pending_ranks += ranks
        if pending_ranks:
            rank, positions = queue.pop()
            assert (rank, positions.tolist()) == (
                min(pending_ranks),
                [min(pending_ranks) + 1] * pending_ranks.count(min(pending_ranks)),
            )
            pending_ranks = [other for other in pending_ranks if other != rank]
        assert bool(queue) == bool(pending_ranks)


@settings(deadline=None, max_examples=150)
@given(
    tokens=st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=40),
    pieces=st.lists(st.text("abc", max_size=40)),
)
def test_merges_match_tiktoken_for_any_rank_table(tokens, pieces):
    vocabulary = [
        *(bytes([byte]) for byte in range(256)),
        *(token.encode() for token in tokens),
    ]
    ranks = {token_bytes: rank for rank, token_bytes in enumerate(vocabulary)}
    reference = tiktoken.Encoding(
        "random", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    pieces = [*pieces, *(token * 3 for token in tokens)]
    encoded = BytePairCodec(ranks).encode_pieces(pa.array(pieces, pa.string()))
    assert encoded.to_pylist() == [reference.encode_ordinary(piece) for piece in pieces]


@pytest.mark.parametrize("kind", [r"\p{L}+", r"\p{N}+", r"\s+", r"(\p{L})\p{L}"])
def test_pre_tokenize_matches_tiktoken_for_all_unicode_characters(kind):
    characters = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        characters[start : start + 256] for start in range(0, len(characters), 256)
    ]
    ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "bytes", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    matched = [
        "".join(pieces)
        for pieces in pre_tokenize(pa.array(texts), regex.compile(kind)).to_pylist()
    ]
    assert matched == [
        bytes(reference.encode_ordinary(text)).decode() for text in texts
    ]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0 ​'sdtLé1٣½-_.\x00",
        "'ll",
        "🙂",
        "é",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "\U000323b0's \U00011de0'll",
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000)),
        " " * 20_000 + "x",
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
    ]
    codec = BytePairCodec.from_file(tokenizer_path(name))
    reference = build_reference_encoding(name)
    encoded_df = documents(spark, list(enumerate(texts))).withColumn(
        "ids", codec.encode("text")
    )
    expected = [
        (n, reference.encode_ordinary(text or ""), (text or "").encode())
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(encoded_df.select("doc_id", "ids", codec.decode("ids")), expected)


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_ids(spark):
    codec = BytePairCodec({bytes([byte]): byte for byte in range(256)})
    assert collect_rows(
        spark.sql("SELECT CAST(NULL AS array<int>) AS ids").select(codec.decode("ids"))
    ) == [(b"",)]
    with pytest.raises(Exception, match="IndexError"):
        spark.sql("SELECT array(256) AS ids").select(codec.decode("ids")).collect()


def test_encode_handles_duplicate_rows_null_ids_and_empty_input(spark):
    encoded_df = queries.byte_pair_encode(
        documents(spark, [(None, "a b"), (1, "a"), (1, "a")])
    )
    assert_rows_equal(
        encoded_df.select("doc_id", "n_tokens"), [(None, 2), (1, 1), (1, 1)]
    )
    assert queries.byte_pair_encode(documents(spark, [])).collect() == []


def test_round_trip_query_matches_tiktoken(spark, small_dir):
    reference = build_reference_encoding("byte_bpe_50k.tiktoken")
    expected = []
    for doc_id, text in collect_rows(
        query_duckdb("SELECT doc_id, text FROM documents", small_dir)
    ):
        ids = np.array(reference.encode_ordinary(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert_rows_equal(queries.byte_pair_round_trip(spark, small_dir), expected)
