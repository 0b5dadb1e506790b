"""Benchmark decontamination based on n-gram overlap.

Benchmark n-grams are sent to the executors as Wu-Manber tables, so the corpus is never shuffled. A
benchmark larger than `part_bytes` is matched one chunk at a time to bound the size of those tables.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    distinct_per_row,
    factorize_windows,
    concat_ranges,
    to_lists,
)
from tillstream.llm.prefix_sums import PrefixSums
from tillstream.llm.tables import row_as_struct, text_or_empty
from tillstream.llm.texts import PUNCTUATION_AND_SPACE, split_words, make_text_udf
from tillstream.llm.wu_manber import WuManberMatcher
from tillstream.operators.frames import materialize

WINDOW_WORDS = 10
PART_BYTES = 8 << 20

_CONTAMINATION_SCHEMA = (
    "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return (`doc_id`, `n_words`, `hit_words`, `item_ids`) for every row, even with a duplicate or null ID.

    Text is split on non-alphanumeric ASCII characters, and A-Z are lowercased. Each benchmark item yields
    n-grams of `ngram_size` words, or one n-gram of all its words if it is shorter. `hit_words` lists the
    document word positions covered by any match, and `item_ids` lists the matched item IDs as sorted
    strings. Null and blank texts have no words or n-grams. Benchmark rows that share an `item_id` count
    as one item, and a null `item_id` is treated as an empty string. Other columns are ignored.
    """
    matches_df = _match_benchmark(
        docs.select("doc_id", "text"), benchmark, ngram_size, part_bytes
    )
    sorted_cols = (
        F.sort_array(f"found.{name}").alias(name) for name in ("hit_words", "item_ids")
    )
    return matches_df.select("row.doc_id", "found.n_words", *sorted_cols)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a match and return the rest unchanged."""
    return (
        _match_benchmark(docs, benchmark, ngram_size, part_bytes)
        .filter(F.size("found.hit_words") == 0)
        .select("row.*")
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, part_bytes: int
) -> DataFrame:
    result_df = docs.select(row_as_struct(docs))
    for items in _parts(benchmark, part_bytes):
        matches = make_text_udf(
            _NgramIndex(items, ngram_size).find, _CONTAMINATION_SCHEMA
        )("row.text")
        if "found" not in result_df.columns:
            result_df = result_df.withColumn("found", matches)
            continue
        merged = (
            F.array_union(f"found.{name}", f"more.{name}").alias(name)
            for name in ("hit_words", "item_ids")
        )
        # Materialize earlier results so that only one chunk's tables are in memory at a time.
        result_df = materialize(result_df).withColumn("more", matches)
        result_df = result_df.select(
            "row", F.struct("found.n_words", *merged).alias("found")
        )
    return result_df


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark as one or more Arrow tables, each exceeding `part_bytes` by at most its last item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items_df = benchmark.select(item_id, text_or_empty().alias("text"))
    sums = PrefixSums.of(
        items_df,
        F.hash("item_id", "text"),
        F.octet_length("item_id") + F.octet_length("text") + 8,
    )
    indexed_df = materialize(sums.number(items_df))
    for start in range(0, max(sums.total_size, 1), part_bytes):
        yield indexed_df.filter(
            F.col("size_before").between(start, start + part_bytes - 1)
        ).select("row.*").toArrow()


class _NgramIndex:
    """Index of distinct benchmark n-grams, with one matcher per length so short items don't slow down the rest."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = split_words(items["text"].combine_chunks(), PUNCTUATION_AND_SPACE)
        item_ids = items["item_id"].combine_chunks().dictionary_encode()
        word_counts = np.diff(words.offsets)
        self._numbers = {
            word: word_id for word_id, word in enumerate(words.spellings())
        }
        self._names = item_ids.dictionary
        self._searches = []
        for length in np.unique(
            np.minimum(word_counts[word_counts > 0], ngram_size)
        ).tolist():
            rows = np.flatnonzero(np.minimum(word_counts, ngram_size) == length)
            starts = concat_ranges(words.offsets[rows], word_counts[rows] - length + 1)
            _, pattern_ids = factorize_windows(words.codes, starts, length)
            pattern_starts = starts[
                np.unique(pattern_ids, return_index=True)[1]
            ].astype(np.int32)
            pattern_ids, postings, _ = distinct_per_row(
                pattern_ids, item_ids.indices.to_numpy()[words.owners()[starts]]
            )
            posting_offsets = np.searchsorted(
                pattern_ids, np.arange(len(pattern_starts) + 1)
            ).astype(np.int32)
            self._searches.append(
                (
                    WuManberMatcher(words.codes, pattern_starts, length),
                    postings.astype(np.int32),
                    posting_offsets,
                )
            )

    def find(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, PUNCTUATION_AND_SPACE)
        word_ids = words.numbered(self._numbers, unknown=-1)
        row_indices = words.owners()
        is_hit = np.zeros(len(word_ids), bool)
        hit_rows = [row_indices[:0]]
        hit_items = [row_indices[:0]]
        for matcher, postings, posting_offsets in self._searches:
            starts, pattern_ids = matcher.search(word_ids)
            in_same_row = (
                row_indices[starts] == row_indices[starts + matcher.length - 1]
            )
            starts = starts[in_same_row]
            pattern_ids = pattern_ids[in_same_row]
            for position in range(matcher.length):
                is_hit[starts + position] = True
            matched_rows, pattern_ids, _ = distinct_per_row(
                row_indices[starts], pattern_ids
            )
            posting_counts = (
                posting_offsets[pattern_ids + 1] - posting_offsets[pattern_ids]
            )
            hit_rows.append(np.repeat(matched_rows, posting_counts))
            hit_items.append(
                postings[concat_ranges(posting_offsets[pattern_ids], posting_counts)]
            )

        hits = np.flatnonzero(is_hit)
        positions = (hits - words.offsets[row_indices[hits]]).astype(np.int32)
        matched_rows, items, _ = distinct_per_row(
            np.concatenate(hit_rows), np.concatenate(hit_items)
        )
        columns = {
            "n_words": pa.array(np.diff(words.offsets)),
            "hit_words": to_lists(positions, np.searchsorted(hits, words.offsets)),
            "item_ids": to_lists(
                self._names.take(items),
                np.searchsorted(matched_rows, np.arange(len(texts) + 1)),
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))
