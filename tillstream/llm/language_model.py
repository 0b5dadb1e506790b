"""Score texts with a hidden Markov (HMM) language model trained on the corpus itself.

Each text is split on ASCII whitespace, A-Z are lowercased, and an end-of-sequence (EOS) token is
appended. The most frequent words get their own HMM symbols. All others share one symbol and split
its probability in proportion to their smoothed counts, so the model covers the full vocabulary with
fixed-size matrices. The vocabulary stays distributed: only the most common words, up to a byte
limit, are sent to the executors, and the rest are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    from_binary,
    iter_batch_slices,
    concat_ranges,
    to_binary,
    to_lists,
)
from tillstream.llm.hidden_markov import HiddenMarkovModel
from tillstream.llm.tables import select_id_and_text, write_intermediate_table
from tillstream.llm.texts import split_words, make_text_udf, iter_text_chunks
from tillstream.operators.frames import materialize
from tillstream.operators.joins import Dimension, join_dimension

COMMON_WORD_BYTES = 6 << 20

_END, _SHARED = 0, 1
_PSEUDOCOUNT = 0.5
_MIN_SYMBOL_COUNT = 5
_ENCODED_SCHEMA = "struct<symbols: binary, n_tokens: long, n_known: long, log_counts: double, other_words: array<binary>>"


class Lexicon(NamedTuple):
    """The most common words, sorted by descending count. The first `symbol_words` have their own HMM symbols."""

    words: pa.Array
    counts: np.ndarray
    symbol_words: int
    ends: int
    # Totals over all training tokens, including EOS.
    tokens: int
    distinct_tokens: int

    @property
    def total_mass(self) -> float:
        """The sum of all smoothed token counts, including one pseudocount for out-of-vocabulary words."""
        return self.tokens + _PSEUDOCOUNT * (self.distinct_tokens + 1)

    def symbol_masses(self) -> np.ndarray:
        masses = (
            np.concatenate([[self.ends, 0], self.counts[: self.symbol_words]])
            + _PSEUDOCOUNT
        )
        masses[_SHARED] += max(self.total_mass - masses.sum(), 0)
        return masses

    def encoder(self):
        """Return a UDF that encodes texts as `_ENCODED_SCHEMA`. `n_known` and `log_counts` exclude `other_words`."""
        rank_by_word: dict[bytes, int] = {}

        def encode(texts: pa.Array) -> pa.Array:
            if not rank_by_word:
                rank_by_word.update(
                    (word, rank)
                    for rank, word in enumerate(
                        self.words.to_numpy(zero_copy_only=False)
                    )
                )
            words = split_words(texts)
            rank = words.numbered(rank_by_word, unknown=len(rank_by_word))
            is_common = rank < len(rank_by_word)
            rare_idx = np.flatnonzero(rank == len(rank_by_word))
            symbols = np.where(
                rank < self.symbol_words, rank + _SHARED + 1, _SHARED
            ).astype(np.uint16)
            row_indices = words.owners()[is_common]
            offsets = words.offsets + np.arange(len(texts) + 1)
            log_counts = np.bincount(
                row_indices,
                np.log10(self.counts[rank[is_common]] + _PSEUDOCOUNT),
                len(texts),
            )
            columns = {
                "symbols": to_binary(
                    np.insert(symbols, words.offsets[1:], _END), offsets
                ),
                "n_tokens": pa.array(np.diff(offsets)),
                "n_known": pa.array(
                    np.bincount(row_indices, minlength=len(texts)) + (self.ends > 0)
                ),
                "log_counts": pa.array(
                    log_counts + math.log10(self.ends + _PSEUDOCOUNT)
                ),
                "other_words": to_lists(
                    words.vocabulary.take(words.codes[rare_idx]),
                    rare_idx.searchsorted(words.offsets),
                ),
            }
            return pa.StructArray.from_arrays(columns.values(), list(columns))

        return make_text_udf(encode, _ENCODED_SCHEMA)


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Dimension
    lexicon: Lexicon
    states: HiddenMarkovModel


def fit_language_model(
    docs: DataFrame,
    num_states: int = 16,
    max_symbols: int = 8192,
    iterations: int = 6,
    max_seq_len: int = 512,
    common_word_bytes: int = COMMON_WORD_BYTES,
) -> LanguageModel:
    """Count the tokens in the corpus, then train the HMM on all texts with `iterations` rounds of Baum-Welch.

    During training, texts longer than `max_seq_len` tokens are split into several sequences to bound
    the memory used by the backward pass. A null text contributes only an EOS token, and duplicate rows
    are counted separately. Empty input produces a model with an empty vocabulary.
    """
    if not _SHARED < max_symbols <= 2**16:
        raise ValueError("the model needs 2 to 65536 symbols")
    texts_df = docs.select("text")
    vocabulary = Dimension.of(
        texts_df.mapInArrow(_count_tokens, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        ends=F.sum(F.when(F.length("word") == 0, F.col("count"))),
    )
    lexicon = _build_lexicon(vocabulary, max_symbols - _SHARED - 1, common_word_bytes)
    unigram = lexicon.symbol_masses() / lexicon.symbol_masses().sum()
    sequences_df = materialize(
        texts_df.select(lexicon.encoder()("text")["symbols"].alias("symbols"))
    )
    hmm = HiddenMarkovModel.initial(unigram, num_states)
    for _ in range(iterations):
        hmm = HiddenMarkovModel.from_counts(
            _expected_counts(sequences_df, hmm, max_seq_len), unigram
        )
    return LanguageModel(vocabulary, lexicon, hmm)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (`doc_id`, `n_tokens`, `n_known`, `base_score`, `score`) for every row, regardless of its ID.

    `score` is the exact log10 probability of the full text, and `base_score` is its log10 probability
    under a smoothed unigram model. `n_known` counts the tokens that were seen in training. A null or
    blank text is scored as a single EOS token. Other columns are ignored.
    """
    hmm = model.states
    log_masses = np.log10(model.lexicon.symbol_masses())

    @F.arrow_udf("double")
    def score_sequences(sequences: pa.Array) -> pa.Array:
        """Return each sequence's log10 likelihood minus the sum of its log10 symbol masses.

        P(token) = P(symbol) * smoothed token count / symbol mass. The caller adds the count term.
        """
        scores = []
        for rows in iter_batch_slices(np.diff(from_binary(sequences)[1]), 8 << 20):
            symbols, offsets = from_binary(sequences[rows], np.uint16)
            log_mass_sums = np.add.reduceat(log_masses[symbols], offsets[:-1])
            scores.append(hmm.log10_likelihoods(symbols, offsets) - log_mass_sums)
        return pa.array(np.concatenate(scores))

    encoded_df = select_id_and_text(docs).select(
        "doc_id", model.lexicon.encoder()("text").alias("encoded")
    )
    staged_df = write_intermediate_table(
        encoded_df.select(
            "doc_id", "encoded.*", F.monotonically_increasing_id().alias("row")
        ),
        "symbols",
    )
    rare_words_df = join_dimension(
        staged_df.select("row", F.explode("other_words").alias("word")),
        model.vocabulary,
        "word",
        "left",
    )
    rare_totals_df = rare_words_df.groupBy("row").agg(
        F.count("count").alias("others_known"),
        F.sum(F.log10(F.zeroifnull("count") + _PSEUDOCOUNT)).alias("others_log"),
    )
    log_counts = F.col("log_counts") + F.zeroifnull("others_log")
    return (
        staged_df.withColumn("over_masses", score_sequences("symbols"))
        .join(rare_totals_df, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("others_known")).alias("n_known"),
            (
                log_counts - F.col("n_tokens") * math.log10(model.lexicon.total_mass)
            ).alias("base_score"),
            (log_counts + F.col("over_masses")).alias("score"),
        )
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts, representing EOS as the empty word."""
    for batch in batches:
        yield pa.record_batch({"word": [b""], "count": [len(batch)]})
        for rows in iter_text_chunks(batch["text"]):
            words = split_words(batch["text"][rows])
            yield pa.record_batch(
                {"word": words.vocabulary, "count": np.bincount(words.codes)}
            )


def _build_lexicon(
    vocabulary: Dimension, max_symbol_words: int, max_bytes: int
) -> Lexicon:
    """Bucket words by frequency and collect as many of the top buckets as fit within `max_bytes`."""
    words = vocabulary.rows.filter(F.length("word") > 0)
    bucket = F.floor(16 * F.log2("count"))
    bucket_sizes = sorted(
        words.groupBy(bucket).agg(F.sum(F.length("word") + 12)).collect(), reverse=True
    )
    num_buckets = int(
        np.searchsorted(
            np.cumsum([size for _, size in bucket_sizes]), max_bytes, "right"
        )
    )
    common_words = words.filter(
        bucket >= bucket_sizes[num_buckets - 1][0] if num_buckets else F.lit(False)
    ).toArrow()
    common_words = common_words.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    counts = common_words["count"].to_numpy()
    totals = vocabulary.measures
    num_symbol_words = min(int((counts >= _MIN_SYMBOL_COUNT).sum()), max_symbol_words)
    words = common_words["word"].combine_chunks()
    return Lexicon(
        words,
        counts,
        num_symbol_words,
        totals["ends"] or 0,
        totals["tokens"] or 0,
        vocabulary.count,
    )


def _expected_counts(
    sequences_df: DataFrame, hmm: HiddenMarkovModel, max_seq_len: int
) -> np.ndarray:
    """Compute the expected count matrix for each partition, then sum the partial results by matrix row."""
    state_cols = [f"state_{state}" for state in range(len(hmm.start))]
    shape = 1 + len(state_cols) + len(hmm.emission), len(state_cols)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            symbols, offsets = from_binary(batch["symbols"], np.uint16)
            num_chunks = -(-np.diff(offsets) // max_seq_len)
            starts = np.repeat(offsets[:-1], num_chunks) + max_seq_len * concat_ranges(
                np.zeros_like(num_chunks), num_chunks
            )
            counts += hmm.expected_counts(
                symbols, starts, np.diff(starts, append=len(symbols))
            )
        nonzero_rows = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *np.ascontiguousarray(counts[nonzero_rows].T, np.float32)],
            ["row", *state_cols],
        )

    partial_df = sequences_df.mapInArrow(
        compute_partial_counts,
        ", ".join(["row long", *(f"{name} float" for name in state_cols)]),
    )
    totals = (
        partial_df.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in state_cols))
        .toArrow()
    )
    counts = np.zeros(shape)
    counts[totals["row"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in state_cols]
    )
    return counts
