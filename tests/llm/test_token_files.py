import json
import random
import string
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rillway.llm import queries
from rillway.llm.token_files import (
    TextEncoder,
    read_manifest,
    read_token_range,
    read_tokens,
    write_tokens,
)
from rillway.llm.token_ids import tokenizer_path
from rillway.llm.token_shards import (
    ShardReader,
    ShardWriter,
    required_bits,
    pack,
    unpack,
)
from tests.comparing import query_duckdb, assert_rows_equal, collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

WORD_BPE = "word_bpe_49k.json"


def encode_with_reference(
    tokenizer_name: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*encoding.ids, 1]
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def encode_by_word(tokenizer_name: str, texts: list[str]) -> list[list[int]]:
    ids, offsets = TextEncoder(tokenizer_path(tokenizer_name), by_word=True).encode(
        pa.array(texts, pa.string())
    )
    return [[*ids[start:end].tolist(), 1] for start, end in pairwise(offsets)]


@pytest.mark.parametrize("bits", range(1, 32))
def test_bit_packing_is_contiguous_and_round_trips(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 1 << bits, 130), (1 << bits) - 1
    )
    packed = pack(ids, bits)
    assert int.from_bytes(packed, "little") == sum(
        int(value) << bits * i for i, value in enumerate(ids)
    )
    assert (
        len(packed) == 192 * bits // 8
        and unpack(packed, bits)[: len(ids)].tolist() == ids.tolist()
    )


def test_bit_width_is_minimal_and_enforced():
    assert [
        required_bits(max_id) for max_id in (0, 1, 31_999, 49_407, 65_535, 65_536)
    ] == [1, 1, 15, 16, 16, 17]
    with pytest.raises(ValueError, match="fit"):
        pack(np.array([8]), 3)


def test_shard_reader_reads_ranges_and_rejects_truncated_shard():
    ids = np.random.default_rng(0).integers(0, 1 << 13, 70_300)
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, 13)
    for block in np.split(ids, [100, 100, 300]):
        writer.append(pa.array([7]), block, np.array([0, len(block)]))
    writer.finish()
    shard = sink.getvalue()
    for start, stop in [
        (0, 1),
        (63, 65),
        (99, 301),
        (100, 100),
        (-5, 3),
        (250, 70_299),
        (70_290, 99_999),
    ]:
        assert (
            ShardReader(pa.BufferReader(shard)).ids(start, stop).tolist()
            == ids[max(start, 0) : stop].tolist()
        )
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(shard[:-3]))


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_BPE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, name, by_word):
    extra_texts = [
        "x<|endoftext|> y",
        "ΟΔΟΣ İ e ́ it 's\x1cso\x85on ",
        *map(generate_text, range(30)),
    ]
    rows = [
        (None, "first"),
        *enumerate([*EDGE_CASE_TEXTS, *extra_texts]),
        (99, "twice"),
        (99, "twice"),
    ]
    output_dir = str(tmp_path / "with space")
    write_tokens(
        documents(spark, rows),
        output_dir,
        TextEncoder(tokenizer_path(name), by_word),
        end_id=1,
        shards=4,
    )
    # Simulate a partial shard left by a lost executor.
    (tmp_path / "with space" / "shard-000001-lost.tokens").write_bytes(b"half")

    ids = encode_with_reference(name, [text for _, text in rows])
    offsets = [0, *accumulate(map(len, ids))]
    assert_rows_equal(
        read_tokens(spark, output_dir),
        [(row[0], offsets[n], len(ids[n]), ids[n]) for n, row in enumerate(rows)],
    )
    assert read_manifest(spark, output_dir).count() == 4
    chunks = sorted(
        collect_rows(read_token_range(spark, output_dir, 3, offsets[-1] - 9))
    )
    assert (
        chunks[0][0] == 3
        and sum((chunk for _, chunk in chunks), []) == sum(ids, [])[3:-9]
    )


def test_plain_words_skip_normalizer_and_pre_tokenizer(monkeypatch):
    slow_path_words = []
    encode_words = TextEncoder._encode_words

    def spy_encode_words(encoder, words):
        slow_path_words.extend(words.to_pylist())
        return encode_words(encoder, words)

    monkeypatch.setattr(TextEncoder, "_encode_words", spy_encode_words)
    texts = ["Word word, WORD?! Größe, Ёлка", "it's 4x 日本語"]
    assert encode_by_word(WORD_BPE, texts) == encode_with_reference(WORD_BPE, texts)
    assert sorted(slow_path_words) == [",", "4x", "?!", "it's", "日本語"]


def test_word_encoding_matches_reference_for_arbitrary_characters():
    # All texts are synthetic.
    rng = random.Random(0)
    alphabet = "aJstIİßẞÿŸΣяЁ×7 \n\xa0\u030c\u0307" * 3 + string.punctuation
    code_point_texts = [
        f"{char} {char}. A{char} {char}b, a{char}'" for char in map(chr, range(0x3100))
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    for texts in (code_point_texts, random_texts, ["only plain"], ["42"], [""], []):
        assert encode_by_word(WORD_BPE, texts) == encode_with_reference(WORD_BPE, texts)


@pytest.mark.parametrize(
    "change", ["keeps case", "keeps punctuation", "has an added word"]
)
def test_word_encoding_respects_custom_tokenizer_config(tmp_path, change):
    config = json.loads(Path(tokenizer_path(WORD_BPE)).read_text(encoding="utf-8"))
    config |= {
        "keeps case": {"normalizer": None},
        "keeps punctuation": {"pre_tokenizer": {"type": "WhitespaceSplit"}},
        "has an added word": {
            "added_tokens": [
                config["added_tokens"][0] | {"content": "qxq", "special": False}
            ]
        },
    }[change]
    (path := tmp_path / "changed.json").write_text(json.dumps(config))
    texts = ["Word word, aqxqb."]
    assert (
        encode_by_word(str(path), texts)
        == encode_with_reference(str(path), texts)
        != encode_with_reference(WORD_BPE, texts)
    )


def test_empty_corpus_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    encoder = TextEncoder(tokenizer_path(WORD_BPE))
    write_tokens(documents(spark, []), output_dir, encoder, end_id=1)
    assert read_tokens(spark, output_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), output_dir, encoder, end_id=1)


def test_query_matches_reference_tokenizer(spark, small_dir):
    doc_ids, texts = zip(
        *collect_rows(
            query_duckdb(
                "SELECT doc_id, text FROM documents ORDER BY doc_id", small_dir
            )
        ),
        strict=True,
    )
    ids = encode_with_reference(WORD_BPE, texts)
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids]
    expected = zip(
        doc_ids, [0, *accumulate(map(len, ids))], map(len, ids), checksums, strict=False
    )
    assert_rows_equal(queries.packed_token_checksums(spark, small_dir), expected)
