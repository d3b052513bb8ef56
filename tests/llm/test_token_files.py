"""Test token IDs against the tokenizer, Huffman codes against brute force, and file round trips."""

import os
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from policylake.llm import token_files, tokenizing
from policylake.llm.huffman import CHECKPOINT_SYMBOLS, HuffmanCode, compute_code_lengths
from tests.llm.support import (
    DOCUMENTS_WITH_IDS,
    EDGE_CASE_DOCUMENTS,
    frame,
    reference_token_ids,
    generate_text,
    records,
)
from tests.support.tables import read_rows

TEXT_FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000'.,×÷aZé7日😀\u0301",
    "'s",
    "'re",
    "the",
    "  ",
]


def encode_texts(encoder: tokenizing.TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts), 2)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def encoders() -> tuple[tokenizing.TextEncoder, Tokenizer]:
    definition = tokenizing.load_tokenizer_definition()
    return tokenizing.TextEncoder(definition, 1 << 20), Tokenizer.from_str(definition)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_chunked_encoding_matches_whole_text_encoding(encoders, texts):
    encoder, reference = encoders
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert encode_texts(encoder, texts) == expected


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_each_tokenizer_when_cache_is_full(file):
    path = f"{os.environ['TOKENIZER_DIR']}/{file}"
    texts = [generate_text(n, 200) for n in range(6)]
    encoder = tokenizing.TextEncoder(
        tokenizing.load_tokenizer_definition(path), memory_bytes=5_000
    )
    assert [encode_texts(encoder, [text])[0] for text in texts] == reference_token_ids(
        texts, 2, path
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits).astype(int)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and (0.5 ** lengths[1:]).sum() == 1
    )
    assert (
        lengths[1:] @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_codes_are_canonical_and_insufficient_max_bits_raises():
    words, _ = HuffmanCode(np.array([2, 1, 3, 3], np.uint8)).encode(np.arange(4))
    assert f"{words[0]:032b}".startswith("10" + "0" + "110" + "111")
    with pytest.raises(ValueError, match="5 symbols"):
        compute_code_lengths(np.ones(5, int), 2)


@pytest.mark.parametrize("count", [1, 255, 256, 257, 5_000])
def test_decoding_can_start_at_any_checkpoint(count):
    symbols = np.random.default_rng(count).zipf(1.3, count) % 900
    code = HuffmanCode(compute_code_lengths(np.bincount(symbols), 11))
    words, checkpoints = code.encode(symbols)
    for start in range(len(checkpoints)):
        expected = symbols[start * CHECKPOINT_SYMBOLS :]
        assert np.array_equal(
            code.decode(words, checkpoints[start:], len(expected)), expected
        )


def test_sample_round_trips_through_token_files(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    ids = reference_token_ids([row["text"] for row in rows], 2)
    expected = [
        (row["doc_id"], start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for row, start, doc_tokens in zip(
            rows, accumulate(map(len, ids), initial=0), ids
        )
    ]
    assert sorted(token_files.run_token_files(spark, sample_dir).collect()) == expected


def test_multi_file_round_trip_preserves_order_and_detects_corruption(spark, tmp_path):
    session = spark.newSession()
    output_dir = tmp_path / "token files"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    token_files.write_token_files(
        frame(session, EDGE_CASE_DOCUMENTS[::-1]), str(output_dir), end_id=9
    )
    actual = records(token_files.read_token_files(spark, str(output_dir)), "start")
    ids = reference_token_ids([row["text"] for row in DOCUMENTS_WITH_IDS], 9)
    assert [row["doc_id"] for row in actual] == [
        row["doc_id"] for row in DOCUMENTS_WITH_IDS
    ]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in actual] == ids
    assert [row["start"] for row in actual] == [0, *accumulate(map(len, ids[:-1]))]

    file, *other_files = output_dir.glob("*.tokens")
    content = file.read_bytes()
    assert other_files
    for corrupted in (
        content[:-1],
        content[:-1] + bytes([content[-1] ^ 1]),
        b"x" + content,
    ):
        file.write_bytes(corrupted)
        with pytest.raises(ValueError):
            list(token_files.read_blocks(str(file)))
    with pytest.raises(FileExistsError):
        token_files.write_token_files(frame(spark, []), str(output_dir), end_id=9)


def test_each_text_is_tokenized_once(spark, tmp_path, monkeypatch):
    tokenized_count = spark.sparkContext.accumulator(0)
    original_encode = token_files._encoded

    def encode_and_count(*args):
        for block in original_encode(*args):
            tokenized_count.add(len(block[0]))
            yield block

    monkeypatch.setattr(token_files, "_encoded", encode_and_count)
    token_files.write_token_files(
        frame(spark, EDGE_CASE_DOCUMENTS), f"{tmp_path}/once", end_id=2
    )
    assert tokenized_count.value == len(DOCUMENTS_WITH_IDS)


def test_write_uses_global_huffman_code_and_leaves_no_temp_files(spark, tmp_path):
    session = spark.newSession()
    output_dir = tmp_path / "files"
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    token_files.write_token_files(
        frame(session, EDGE_CASE_DOCUMENTS), str(output_dir), end_id=2
    )
    ids = np.concatenate(
        reference_token_ids([row["text"] for row in DOCUMENTS_WITH_IDS], 2)
    )
    lengths = compute_code_lengths(np.bincount(ids), 18).tobytes()
    files = set(output_dir.glob("*.tokens"))
    assert len(files) > 1 and set(output_dir.iterdir()) == {
        *files,
        output_dir / "index.parquet",
    }
    assert all(
        file.read_bytes().startswith(lengths, token_files._FILE_HEADER.size)
        for file in files
    )


def test_failed_write_cleans_up_temp_files(spark, tmp_path):
    docs_df = frame(spark, EDGE_CASE_DOCUMENTS)
    output_dir = tmp_path / "files"
    with pytest.raises(ValueError, match="at most 2 bits"):
        token_files.write_token_files(
            docs_df, str(output_dir), end_id=2, max_code_bits=2
        )
    assert not list(output_dir.iterdir())


def test_empty_input_returns_no_rows(spark, tmp_path):
    token_files.write_token_files(frame(spark, []), f"{tmp_path}/none", end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").isEmpty()
