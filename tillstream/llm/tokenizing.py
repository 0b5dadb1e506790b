"""Tokenize documents with a byte-level BPE tokenizer file from the `tokenizers` library."""

import os
import re
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from tillstream.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    iter_batch_slices,
    to_binary,
)
from tillstream.llm.texts import iter_text_chunks

# Storage format of token ids in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 32 << 20
_BYTES_PER_CALL = 2048

# Byte classes used to detect word boundaries.
_OTHER, _LETTER, _SPACE, _MARK = range(4)


class TextEncoder:
    """A much faster, caching equivalent of `Tokenizer.encode(text, add_special_tokens=False)`.

    In a supported tokenizer, no token spans the boundary from a visible character to whitespace, or
    from a letter to punctuation. Texts are split into words at those boundaries, and each word is
    tokenized once and cached.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if not _supports_whitespace_splitting(self._tokenizer, added_tokens):
            raise ValueError(
                "the tokenizer must be a byte-level BPE that neither normalizes, adds nor strips spaces"
            )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        punctuation = set(string.punctuation).difference(
            *(token.content for token in added_tokens)
        )
        class_to_chars = {
            _LETTER: string.ascii_letters,
            _SPACE: " \n",
            _MARK: punctuation,
        }
        char_to_class = {
            char: byte_class
            for byte_class, chars in class_to_chars.items()
            for char in chars
        }
        self._kinds = bytes(char_to_class.get(chr(byte), _OTHER) for byte in range(256))
        self._words = self._ids = pa.array([], pa.binary())

    @property
    def vocabulary_size(self) -> int:
        return len(self._token_bytes)

    def encode(
        self, batches: Iterator[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Encode (`doc_id`, `text`) batches as (doc ids, token ids, offsets) chunks, ending each text with `end_id`."""
        for batch in batches:
            chunks = [
                (rows, *self._cut(batch["text"][rows]))
                for rows in iter_text_chunks(batch["text"])
            ]
            cache_indices = self._remember([words.dictionary for _, words, _ in chunks])
            start = 0
            for rows, words, text_offsets in chunks:
                encoded = self._ids.take(
                    cache_indices.slice(start, len(words.dictionary))
                )
                ids, word_offsets = from_binary(
                    encoded.take(words.indices), TOKEN_ID_DTYPE
                )
                offsets = word_offsets[text_offsets]
                start = start + len(encoded)
                yield batch["doc_id"][rows], np.insert(
                    ids, offsets[1:], end_id
                ), offsets + np.arange(len(offsets))

    def _cut(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split `texts` and return the dictionary-encoded words with each text's offset into them."""
        data, offsets = from_binary(texts)
        byte_classes = self._kinds_of(data)
        candidates = np.flatnonzero(byte_classes >= _SPACE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = byte_classes[candidates - 1] == _LETTER
        remaining_spaces = candidates[
            ~is_boundary[candidates] & (byte_classes[candidates] == _SPACE)
        ]
        is_boundary[remaining_spaces] = _follows_non_whitespace(data, remaining_spaces)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        return np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)

    def _remember(self, words: list[pa.Array]) -> pa.Array:
        """Tokenize and cache any uncached words, and return the cache index of each of `words`."""
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newest entries, since the words seen first are the most likely to recur.
            self._words, self._ids = (
                column[: len(column) * 3 // 4] for column in (self._words, self._ids)
            )
        num_cached = len(self._words)
        all_words = pa.concat_arrays([self._words, *words]).dictionary_encode()
        new_words = all_words.dictionary[num_cached:]
        data, offsets = from_binary(new_words)
        # Words that start with whitespace and end in a visible character tokenize the same when concatenated.
        can_concat = (
            self._kinds_of(data[offsets[:-1]]) == _SPACE
        ) & _follows_non_whitespace(data, offsets[1:])
        standalone = new_words.filter(~can_concat)
        batchable = new_words.filter(can_concat)
        encoded = [
            self._ask_library(standalone, 0),
            self._ask_library(batchable, _BYTES_PER_CALL),
        ]
        new_ids = pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(can_concat, kind="stable"))
        )
        self._words, self._ids = all_words.dictionary, pa.concat_arrays(
            [self._ids, new_ids]
        )
        return all_words.indices[num_cached:]

    def _ask_library(self, words: pa.Array, batch_bytes: int) -> pa.Array:
        """Tokenize words concatenated up to `batch_bytes` per call, then split the ids per word by byte length."""
        (data, offsets), id_buffer = from_binary(words), []
        for rows in iter_batch_slices(np.diff(offsets), batch_bytes):
            text = data[offsets[rows.start] : offsets[rows.stop]].tobytes().decode()
            id_buffer += self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )[0].ids
        ids = np.fromiter(id_buffer, TOKEN_ID_DTYPE, len(id_buffer))
        return to_binary(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], TextEncoder]:
    """A function that gives a task its encoder for a file, by default `byte_bpe_50k.json` in `$TOKENIZER_DIR`.

    The file is broadcast, so only the submitting machine needs it. A worker keeps a broadcast's
    value from one task of a job to the next, and with it the encoder and the words that it knows.
    """
    tokenizer_file = Path(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    broadcast = spark.sparkContext.broadcast(
        {"definition": tokenizer_file.read_text(encoding="utf-8")}
    )

    def get_encoder() -> TextEncoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TextEncoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _supports_whitespace_splitting(tokenizer: Tokenizer, added_tokens) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel):
        return False
    for token in added_tokens:
        if (
            token.lstrip
            or token.rstrip
            or token.single_word
            or not re.fullmatch("[!-~]+", token.content)
        ):
            return False
    return pre_tokenizer.use_regex and not pre_tokenizer.add_prefix_space


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position in UTF-8 `data` is guaranteed not to be whitespace."""
    last, second_last, third_last = (
        data.take(positions - offset, mode="wrap") for offset in (1, 2, 3)
    )
    # Non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    return (
        ((last > 0x20) & (last < 0x7F)) | (second_last >= 0xC3) | (third_last >= 0xE4)
    )
