"""Process Arrow text columns in chunks of a few megabytes, without creating a Python object per word."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_batch_slices,
    to_binary,
)

# Word separator sets: ASCII whitespace, or every non-alphanumeric ASCII byte.
WHITESPACE = b"\t\n\v\f\r "
PUNCTUATION_AND_SPACE = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_LOWERCASE_TABLE = bytes(range(256)).lower()
_CHUNK_BYTES = 2 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text i is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        return offsets_to_row_indices(self.offsets)

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as UTF-8 `bytes` objects."""
        return self.vocabulary.to_numpy(zero_copy_only=False)

    def numbered(self, word_to_id: dict[bytes, int], unknown: int) -> np.ndarray:
        """Map each word to its id in `word_to_id`, using `unknown` for out-of-vocabulary words."""
        word_ids = [word_to_id.get(word, unknown) for word in self.spellings()]
        return np.array(word_ids, np.int32)[self.codes]


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> EncodedWords:
    """Split texts into non-empty words on any byte in `separators`, lowercasing ASCII letters."""
    data, offsets = from_binary(texts)
    data = data.tobytes()
    in_word = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    word_bytes = np.frombuffer(data.translate(_LOWERCASE_TABLE, separators), np.uint8)
    words = to_binary(
        word_bytes, lengths_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices that bound a task's working memory regardless of batch size. Texts are never split."""
    return iter_batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), _CHUNK_BYTES
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` in chunks. `func` must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in iter_text_chunks(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)
