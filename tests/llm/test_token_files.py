import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    SKEWED_ID_ROWS,
    EDGE_CASE_ROWS,
    make_docs_df,
    sort_by_id,
    generate_text,
    read_rows,
    reference_token_ids,
    unpack_ids,
)
from tillstream.llm import plans, tokenizing
from tillstream.llm.packing import chunk_documents
from tillstream.llm.range_coder import CorruptBlock, decode_block, encode_block
from tillstream.llm.token_files import read_tokens, write_tokens
from tillstream.llm.tokenizing import TextEncoder

FRAGMENTS = (
    *" \n\t\r\x00\x1c\x7f\x85\xa0   　'sl1.éà…漢か🙂",
    "  ",
    " the",
    "'re",
    "<|endoftext|>",
)


def load_encoder(filename: str) -> TextEncoder:
    return TextEncoder(
        Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")
    )


def encode_texts(encoder, texts) -> list[list[int]]:
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.string())}
    )
    return [
        ids[start:end].tolist()
        for _, ids, offsets in encoder.encode([batch], end_id=7)
        for start, end in pairwise(offsets)
    ]


@pytest.fixture(scope="module")
def encoder():
    return load_encoder("byte_bpe_50k.json")


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, texts):
    assert encode_texts(encoder, texts) == [
        reference_token_ids(text, 7) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    for text in (generate_text(300, seed) for seed in range(5)):
        assert encode_texts(encoder, [text]) == [reference_token_ids(text, 7)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_encoder("word_bpe_49k.json")


@pytest.mark.parametrize("count", [0, 1, 127, 128, 129, 5000, 200_001])
@pytest.mark.parametrize("alphabet", [1, 2, 300, 50_257, 2**19])
def test_block_encoding_round_trips(count, alphabet):
    rng = np.random.default_rng(count)
    skewed_ids = rng.zipf(1.3, count) % alphabet
    uniform_ids = rng.integers(0, alphabet, count)
    ids = np.where(np.arange(count) < count / 2, alphabet - 1 - skewed_ids, uniform_ids)
    assert np.array_equal(decode_block(encode_block(ids, alphabet)), ids)


def bits_per_id(ids) -> float:
    block = encode_block(np.asarray(ids), 50_257)
    assert np.array_equal(decode_block(block), ids)
    return 8 * len(block) / len(ids)


def test_range_coder_learns_each_context_order():
    assert 6 < bits_per_id(np.random.default_rng(0).integers(0, 64, 300_000)) < 6.7
    assert bits_per_id(np.arange(300_000) * 7 % 1009) < 1
    # Each ID is determined by the previous two; an order-1 context leaves 100 equally likely values.
    ids = [0, 1]
    while len(ids) < 300_000:
        ids.append((ids[-1] + 98 * ids[-2]) % 101)
    assert len(set(pairwise(ids))) > 10_000
    assert bits_per_id(ids) < 1.5


def test_detects_block_corruption():
    block = encode_block(np.arange(300), 300)
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in (b"", block[:-4], block + bytes(4), *bit_flipped_blocks):
        with pytest.raises(CorruptBlock):
            decode_block(corrupt_block)


def test_rejects_ids_outside_alphabet():
    with pytest.raises(ValueError, match="alphabet"):
        encode_block(np.array([3]), 3)


def expected_layout(rows):
    sorted_rows = sort_by_id(rows)
    encoded = [reference_token_ids(text, 0) for _, text in sorted_rows]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, ids, offset in zip(sorted_rows, encoded, offsets, strict=False)
    ]


@pytest.mark.parametrize("block_ids", [10, 1_000_000])
def test_edge_case_rows_round_trip_in_id_order(
    spark, odd_docs, tmp_path, block_ids, fixed_partitions
):
    write_tokens(odd_docs, str(tmp_path / "tokens"), end_id=0, block_ids=block_ids)
    actual = read_tokens(spark, str(tmp_path / "tokens")).collect()
    assert_same_rows(
        [(*row[:3], unpack_ids(row.ids)) for row in actual],
        expected_layout(EDGE_CASE_ROWS),
    )


def test_duplicate_and_null_ids_do_not_skew_partitions(
    spark, tmp_path, fixed_partitions
):
    path = str(tmp_path / "tokens")
    write_tokens(make_docs_df(spark, SKEWED_ID_ROWS), path, end_id=0)
    actual = read_tokens(spark, path).collect()
    assert_same_rows(
        [(*row[:3], unpack_ids(row.ids)) for row in actual],
        expected_layout(SKEWED_ID_ROWS),
    )
    partition_counts = (
        spark.read.parquet(path).groupBy("part").agg(F.sum(F.size("doc_ids"))).collect()
    )
    assert max(count for _, count in partition_counts) < len(actual) / 4


def test_invalid_utf8_is_encoded_as_replacement_characters(spark, tmp_path):
    # Deliberately invalid UTF-8: a Latin-1 byte and a truncated multibyte sequence.
    text = b"caf\xe9 au lait \xe2\x82"
    docs = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(text).cast("string").alias("text")
    )
    write_tokens(docs, str(tmp_path / "tokens"), end_id=0)
    for tokenized_df in (
        read_tokens(spark, str(tmp_path / "tokens")),
        chunk_documents(docs, end_id=0),
    ):
        assert unpack_ids(tokenized_df.first().ids) == reference_token_ids(
            text.decode(errors="replace"), 0
        )


def test_reading_corrupt_file_raises(spark, tmp_path):
    write_tokens(
        make_docs_df(spark, [(1, "some text")]), str(tmp_path / "good"), end_id=0
    )
    truncated_df = spark.read.parquet(str(tmp_path / "good")).withColumn(
        "code", F.substring("code", 1, 30)
    )
    truncated_df.write.parquet(str(tmp_path / "bad"))
    with pytest.raises(PythonException, match="CorruptBlock"):
        read_tokens(spark, str(tmp_path / "bad")).collect()


def test_empty_input_round_trips(spark, no_docs, tmp_path):
    write_tokens(no_docs, str(tmp_path / "tokens"), end_id=0)
    assert read_tokens(spark, str(tmp_path / "tokens")).collect() == []


def test_plan_matches_reference_tokenizer(spark, corpus_dir, fixed_partitions):
    layout = expected_layout(read_rows(corpus_dir, "documents", "doc_id", "text"))
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in layout]
    assert_same_rows(plans.token_blocks(spark, corpus_dir), expected)
