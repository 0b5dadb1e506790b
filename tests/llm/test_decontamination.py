import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, read_rows, words
from tillstream.llm import plans
from tillstream.llm.decontamination import drop_contaminated, find_contamination
from tillstream.llm.wu_manber import WuManberMatcher

BENCHMARK_ITEMS = [
    (9, " ".join(words(30_000, seed=1)[-14:])),
    (10, ", ".join(words(30_000, seed=1)[-16:-4]).replace("k", "K")),
    (10, "the same order"),
    (11, "nine of these " + " ".join(words(509, seed=1)[-9:])),
    (12, "ONE!"),
    (12, "ONE!"),
    (13, "order same words"),
    (None, "cödé 漢字"),
    (14, "ünï"),
    (15, None),
    (16, " ... "),
]


def make_benchmark_df(spark, items):
    ids = [item_id for item_id, _ in items]
    texts = [text for _, text in items]
    return spark.createDataFrame(
        pa.table(
            {"item_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def expected_contamination(rows, items):
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - 9, min(len(tokens), 1))):
            ngram_index[tokens[start : start + 10]].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        tokens = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    item_ids |= ngram_index[tokens[start : start + length]]
        yield doc_id, len(tokens), sorted(matched_positions), sorted(item_ids)


@pytest.mark.parametrize("length", [1, 2, 3, 6, 10])
@pytest.mark.parametrize("alphabet", [1, 2, 50])
def test_wu_manber_search_matches_brute_force(length, alphabet):
    text = np.random.default_rng(length).integers(0, alphabet, 3000)
    starts = np.array([0, 250, 251, 1000, len(text) - length])
    expected = {
        (pos, pattern_id)
        for pattern_id, start in enumerate(starts)
        for pos in range(len(text) - length + 1)
        if np.array_equal(text[pos : pos + length], text[start : start + length])
    }
    assert sorted(
        zip(*WuManberMatcher(text, starts, length).search(text), strict=True)
    ) == sorted(expected)


def test_shift_table_prunes_most_positions():
    patterns, text = np.random.default_rng(0).integers(0, 1000, (2, 20_000))
    assert (
        len(WuManberMatcher(patterns, np.arange(0, 19_000, 10), 10).possible_ends(text))
        < len(text) / 50
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_edge_cases_match_brute_force_for_any_part_size(spark, odd_docs, part_bytes):
    result_df = find_contamination(
        odd_docs, make_benchmark_df(spark, BENCHMARK_ITEMS), part_bytes=part_bytes
    )
    assert_same_rows(result_df, expected_contamination(EDGE_CASE_ROWS, BENCHMARK_ITEMS))


def test_drop_contaminated_keeps_clean_rows_unchanged(spark, odd_docs):
    clean_df = drop_contaminated(odd_docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    expected = [
        row
        for row, overlap in zip(
            EDGE_CASE_ROWS,
            expected_contamination(EDGE_CASE_ROWS, BENCHMARK_ITEMS),
            strict=True,
        )
        if not overlap[2]
    ]
    assert clean_df.dtypes == odd_docs.dtypes and 0 < len(expected) < len(
        EDGE_CASE_ROWS
    )
    assert_same_rows(clean_df.select("doc_id", "text"), expected)


def test_handles_empty_documents_or_benchmark(spark, odd_docs, no_docs):
    assert (
        find_contamination(no_docs, make_benchmark_df(spark, BENCHMARK_ITEMS)).collect()
        == []
    )
    assert_same_rows(
        find_contamination(odd_docs, make_benchmark_df(spark, [])),
        expected_contamination(EDGE_CASE_ROWS, []),
    )


def test_plan_matches_brute_force(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            num_words,
            len(matched_positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(matched_positions),
        )
        for doc_id, num_words, matched_positions, ids in expected_contamination(
            rows, read_rows(corpus_dir, "benchmark", "item_id", "text")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(plans.benchmark_overlap(spark, corpus_dir), expected)
