import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, generate_text, read_rows
from tillstream.llm import plans
from tillstream.llm.arrays import lengths_to_offsets
from tillstream.llm.hidden_markov import HiddenMarkovModel
from tillstream.llm.language_model import fit_language_model, score_texts

SEQUENCES = [[0], [1, 2, 3, 0], [3, 3], [2, 1, 1, 3, 0], [1, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
OFFSETS = lengths_to_offsets([len(sequence) for sequence in SEQUENCES])


@pytest.fixture
def small_model():
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def enumerate_state_paths(model, sequence):
    """Yield every hidden state path and its joint probability with `sequence`."""
    for path in product(range(len(model.start)), repeat=len(sequence)):
        transition_prob = math.prod(model.transition[pair] for pair in pairwise(path))
        yield path, model.start[path[0]] * transition_prob * model.emission[
            sequence, path
        ].prod()


def tokens(text) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def expected_base_scores(train_rows, rows):
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), sum(
            math.log10((count + 0.5) / total) for count in token_counts
        )


def test_forward_algorithm_matches_brute_force(small_model):
    expected = [
        math.log10(
            sum(prob for _, prob in enumerate_state_paths(small_model, sequence))
        )
        for sequence in SEQUENCES
    ]
    assert small_model.log10_likelihoods(SYMBOLS, OFFSETS) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_brute_force(small_model):
    expected = np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        likelihood = sum(
            prob for _, prob in enumerate_state_paths(small_model, sequence)
        )
        for path, prob in enumerate_state_paths(small_model, sequence):
            row_indices = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(expected, (row_indices, path * 2), prob / likelihood)
    assert small_model.expected_counts(
        SYMBOLS, OFFSETS[:-1], np.diff(OFFSETS)
    ) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("common_word_bytes", [1 << 20, 1000])
def test_edge_case_scores_match_reference(
    spark, odd_docs, common_word_bytes, without_broadcasts
):
    train_rows = [*EDGE_CASE_ROWS[:9], (20, generate_text(3000, seed=2))]
    model = fit_language_model(
        make_docs_df(spark, train_rows),
        3,
        10,
        iterations=2,
        common_word_bytes=common_word_bytes,
    )
    counts = Counter(token for _, text in train_rows for token in tokens(text))
    symbols = {
        b"": 0,
        **{
            word: 2 + rank
            for rank, word in enumerate(model.lexicon.words[:8].to_pylist())
        },
    }
    rare_word_mass = 0.5 + sum(
        count + 0.5 for token, count in counts.items() if token not in symbols
    )

    def compute_reference_score(text):
        state_probs = model.states.start
        log_likelihood = 0.0
        for token in tokens(text):
            word_prob = (
                1 if token in symbols else (counts[token] + 0.5) / rare_word_mass
            )
            state_probs = (
                state_probs * model.states.emission[symbols.get(token, 1)] * word_prob
            )
            (
                state_probs,
                log_likelihood,
            ) = state_probs / state_probs.sum() @ model.states.transition, log_likelihood + math.log10(
                state_probs.sum()
            )
        return log_likelihood

    expected = [
        (*base, compute_reference_score(row[1]))
        for base, row in zip(
            expected_base_scores(train_rows, EDGE_CASE_ROWS),
            EDGE_CASE_ROWS,
            strict=True,
        )
    ]
    assert_same_rows(score_texts(odd_docs, model), expected)


def test_empty_training_set_gives_empty_vocabulary(spark, no_docs):
    model = fit_language_model(no_docs, iterations=1)
    assert score_texts(no_docs, model).collect() == []
    assert_same_rows(
        score_texts(make_docs_df(spark, [(1, "a b")]), model),
        [(1, 3, 0, 0.0, 3 * math.log10(0.5))],
    )


def test_plan_beats_unigram_baseline_on_held_out_texts(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    result_df = plans.language_model_scores(spark, corpus_dir)
    train_rows = [row for row in rows if zlib.crc32(b"%d" % row[0]) % 5 != 1]
    scored_rows = result_df.collect()
    base_scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scored_rows
    ]
    assert_same_rows(base_scores, expected_base_scores(train_rows, rows))
    assert {row.train_tokens for row in scored_rows} == {
        sum(row.n_tokens for row in scored_rows if not row.held_out)
    }
    held_out = [row for row in scored_rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.15 * sum(
        row.n_tokens for row in held_out
    )
