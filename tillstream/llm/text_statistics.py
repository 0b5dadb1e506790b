"""Language-agnostic document statistics for text quality filtering."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillstream.llm.arrays import (
    distinct_per_row,
    from_binary,
    factorize_windows,
    offsets_to_row_indices,
    concat_ranges,
)
from tillstream.llm.texts import EncodedWords, split_words, make_text_udf

# Any ASCII byte not listed here is classified as a symbol.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "punctuation": b".,;:?'\"()-",
}
_CLASS_NAMES = (*_BYTE_CLASSES, "symbol")
_BYTE_TO_CLASS = np.full(256, len(_BYTE_CLASSES))
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _BYTE_TO_CLASS[list(_members)] = _number

STATISTIC_NAMES = (
    *(f"{name}_share" for name in _CLASS_NAMES),
    *(
        "words",
        "mean_word_bytes",
        "short_word_share",
        "long_word_share",
        "top_word_share",
        "word_variety",
    ),
    *(
        "repeated_pair_share",
        "repeated_phrase_share",
        "words_per_line",
        "repeated_line_share",
    ),
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct with a double field for each of `STATISTIC_NAMES`, all 0 for null or empty text."""
    fields = ", ".join(f"{name}: double" for name in STATISTIC_NAMES)
    return make_text_udf(_compute_statistics, f"struct<{fields}>")(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    data, offsets = from_binary(texts)
    bin_indices = (
        offsets_to_row_indices(offsets) * len(_CLASS_NAMES) + _BYTE_TO_CLASS[data]
    )
    class_counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(_CLASS_NAMES))
        .reshape(len(texts), -1)
        .T
    )
    stats = {
        f"{name}_share": _safe_divide(row, np.diff(offsets))
        for name, row in zip(_CLASS_NAMES, class_counts, strict=True)
    }

    words = split_words(texts)
    lines = split_words(texts, b"\n")
    word_counts = np.diff(words.offsets)
    row_indices, distinct_codes, term_freqs = distinct_per_row(
        words.owners(), words.codes
    )
    lengths = np.diff(from_binary(words.vocabulary)[1])[distinct_codes]
    max_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_freqs, row_indices, term_freqs)
    stats |= {
        "words": word_counts.astype(float),
        "mean_word_bytes": _safe_divide(
            np.bincount(row_indices, term_freqs * lengths, len(texts)), word_counts
        ),
        "short_word_share": _safe_divide(
            np.bincount(row_indices, term_freqs * (lengths <= 3), len(texts)),
            word_counts,
        ),
        "long_word_share": _safe_divide(
            np.bincount(row_indices, term_freqs * (lengths >= 25), len(texts)),
            word_counts,
        ),
        "top_word_share": _safe_divide(max_freqs, word_counts),
        # Use the Heaps' law exponent because, unlike the type-token ratio, it barely depends on text length.
        "word_variety": np.log1p(np.bincount(row_indices, minlength=len(texts)))
        / np.log1p(np.maximum(word_counts, 1)),
        "repeated_pair_share": _duplicate_ngram_fraction(words, 2),
        "repeated_phrase_share": _duplicate_ngram_fraction(words, 5),
        "words_per_line": _safe_divide(word_counts, np.diff(lines.offsets)),
        "repeated_line_share": _duplicate_ngram_fraction(lines, 1),
    }
    return pa.StructArray.from_arrays(
        [pa.array(stats[name]) for name in STATISTIC_NAMES], STATISTIC_NAMES
    )


def _duplicate_ngram_fraction(words: EncodedWords, n: int) -> np.ndarray:
    """Return the fraction of each text's n-grams that already occurred earlier in that text."""
    ngram_counts = np.maximum(np.diff(words.offsets) - n + 1, 0)
    _, ngram_ids = factorize_windows(
        words.codes, concat_ranges(words.offsets[:-1], ngram_counts), n
    )
    row_indices, _, _ = distinct_per_row(
        np.repeat(np.arange(len(ngram_counts)), ngram_counts), ngram_ids
    )
    return _safe_divide(
        ngram_counts - np.bincount(row_indices, minlength=len(ngram_counts)),
        ngram_counts,
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
