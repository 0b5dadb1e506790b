import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, read_rows, words
from tillstream.llm import near_duplicates, plans
from tillstream.llm.near_duplicates import (
    NEAR_DUPLICATE,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillstream.llm.pigeonhole import BandIndex, iter_bands, merge_components
from tillstream.llm.shingles import JaccardConfig, build_shingle_sets


def shingles(text, width=5) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, min(len(tokens), 1)))
    )


def find_similar_pairs(texts, config=NEAR_DUPLICATE):
    for (i, left), (j, right) in combinations(
        enumerate(shingles(text, config.words) for text in texts), 2
    ):
        if (
            left
            and right
            and 100 * min(len(left), len(right))
            >= config.percent * max(len(left), len(right))
        ):
            intersection_size = len(left & right)
            if 100 * intersection_size >= config.percent * (
                len(left) + len(right) - intersection_size
            ):
                yield i, j


def expected_components(rows, config=NEAR_DUPLICATE):
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for left, right in find_similar_pairs([text for _, text in rows], config):
        left, right = rows[left][0], rows[right][0]
        if None not in (left, right) and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles(text, config.words)), min(components[doc_id]))
        for doc_id, text in rows
    ]


def apply_random_edits(
    original: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 1)] = [
            f"new{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return edited


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts of many lengths, with variants on both sides of the similarity threshold and band boundaries."""
    rng, texts = random.Random(seed), []
    for size in (1, 4, 6, 9, 12, 19, 21, 35, 38, 66, 70, 130, 140):
        variants = [words(size, rng.random())]
        for _ in range(9):
            source = rng.choice(variants)
            truncated = source[: len(source) - rng.randint(0, size // 5)]
            variants.append(
                apply_random_edits(truncated, rng.randint(0, 1 + size // 40), rng)
            )
        texts += map(" ".join, variants)
    return texts


@pytest.mark.parametrize(
    "similarity",
    [NEAR_DUPLICATE, JaccardConfig(1, 80), JaccardConfig(2, 35), JaccardConfig(3, 100)],
)
@pytest.mark.parametrize("seed", range(4))
def test_candidates_include_all_similar_pairs_in_both_directions(seed, similarity):
    texts = generate_near_duplicates(seed)
    shingle_sets = build_shingle_sets(pa.array(texts), similarity.words)
    candidates = defaultdict(set)
    for index in map(BandIndex, iter_bands(shingle_sets, similarity)):
        for row, set_id in enumerate(index.band.sets):
            candidates[set_id].update(index.candidates(row))
    assert all(
        j in candidates[i] and i in candidates[j]
        for i, j in find_similar_pairs(texts, similarity)
    )
    expected = expected_components(list(enumerate(texts)), similarity)
    labels = merge_components(
        shingle_sets, similarity, np.arange(len(texts)), shingle_sets.sizes
    )
    assert labels.tolist() == [component for _, _, component in expected]


def test_candidates_exclude_texts_sharing_only_half_their_words():
    shingle_sets = build_shingle_sets(
        pa.array(
            [" ".join(words(60, seed=0) + words(60, seed)) for seed in range(1, 200)]
        ),
        5,
    )
    for index in map(BandIndex, iter_bands(shingle_sets, NEAR_DUPLICATE)):
        assert all(
            index.candidates(row).tolist() == [set_id]
            for row, set_id in enumerate(index.band.sets)
        )


def test_edge_cases_and_borderline_variants_match_brute_force(
    spark, odd_docs, without_broadcasts
):
    rows = list(enumerate(generate_near_duplicates(7), start=100))
    docs = odd_docs.unionByName(make_docs_df(spark, rows), allowMissingColumns=True)
    assert_same_rows(
        find_near_duplicates(docs), expected_components(EDGE_CASE_ROWS + rows)
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    tokens = [f"w{i}" for i in range(400)]
    chain = [
        (30 - step, " ".join(tokens[10 * step : 10 * step + 94])) for step in range(12)
    ]
    rows = [*chain, (50, " ".join(tokens[121:215]))]
    component_ids = {
        row.doc_id: row.component_id
        for row in find_near_duplicates(make_docs_df(spark, rows)).collect()
    }
    assert component_ids == {**dict.fromkeys(range(19, 31), 19), 50: 50}


def test_splitting_canopies_into_blocks_preserves_components(spark):
    rng = random.Random(1)
    original = words(120, seed=5)
    variants = [
        apply_random_edits(original, rng.randint(0, 7), rng) for _ in range(150)
    ]
    variants += [apply_random_edits(rng.choice(variants), 2, rng) for _ in range(100)]
    rows = list(enumerate([*map(" ".join, variants), *generate_near_duplicates(3)]))
    assert_same_rows(
        find_near_duplicates(make_docs_df(spark, rows), block_shingles=3000),
        expected_components(rows),
    )


@pytest.fixture
def sent(monkeypatch) -> list[int]:
    """Record the number of shingle sets that each pass sends to the comparison tasks."""
    counts = []
    original_links_within = near_duplicates._links_within

    def spy_links_within(tiles_df, *args):
        counts.append(tiles_df.count())
        return original_links_within(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_within", spy_links_within)
    return counts


def test_work_is_linear_for_templated_texts_just_below_threshold(spark, sent):
    template = words(100, seed=6)
    rows = [
        (doc_id, " ".join([*template, *(f"own{doc_id}x{n}" for n in range(14))]))
        for doc_id in range(900)
    ]
    result_df = find_near_duplicates(make_docs_df(spark, rows), block_shingles=5000)
    assert result_df.filter("doc_id = component_id").count() == len(rows)
    assert len(rows) <= sum(sent) < 5 * len(rows)


def test_work_is_linear_for_large_near_duplicate_cluster(spark, sent):
    rng = random.Random(2)
    original = words(100, seed=6)
    insert_positions = enumerate(rng.choices(range(100), k=1500))
    texts = [
        original,
        *([*original[:pos], f"own{i}", *original[pos:]] for i, pos in insert_positions),
    ]
    result_df = find_near_duplicates(
        make_docs_df(spark, list(enumerate(map(" ".join, texts)))), block_shingles=5000
    )
    assert result_df.select("component_id").distinct().collect() == [(0,)]
    # A variant is compared with the original and, for each of its four missing shingles, with other variants missing it.
    assert sum(sent) < 5 * len(texts)


def test_deduplication_keeps_min_id_rows_per_component_unchanged(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [row for row in EDGE_CASE_ROWS if row[0] not in (6, 7)],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


def test_plan_matches_brute_force(spark, corpus_dir):
    expected = expected_components(read_rows(corpus_dir, "documents", "doc_id", "text"))
    assert_same_rows(plans.near_duplicate_groups(spark, corpus_dir), expected)
