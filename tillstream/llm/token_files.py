"""Read and write a tokenized corpus as range-coded blocks.

Blocks are stored as Parquet rows, so Spark commits them atomically on any file system and splits
them across readers. Each task encodes one `doc_id` range, so (`part`, `block`) defines the block
order. Each block contains whole documents, decodes independently and has its own checksums.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType

from tillstream.llm.arrays import lengths_to_offsets, to_binary
from tillstream.llm.range_coder import decode_block, encode_block
from tillstream.llm.tables import PARQUET_OPTIONS, select_id_and_utf8_text
from tillstream.llm.tokenizing import broadcast_encoder
from tillstream.schemas import build_schema

TOKENS_PER_BLOCK = 2_000_000

# `ids_before` is the block's token offset within its partition; `lengths` is the token count per document.
BLOCK_SCHEMA = (
    build_schema(
        part="integer", block="integer", ids_before="long", n_ids="long", code="binary"
    )
    .add("doc_ids", ArrayType(LongType()))
    .add("lengths", ArrayType(LongType()))
)

_TokenChunk = tuple[pa.Array, np.ndarray, np.ndarray]


def write_tokens(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    block_ids: int = TOKENS_PER_BLOCK,
) -> None:
    """Write each document's token ids, followed by `end_id`, to a new directory in ascending `doc_id` order.

    A block is flushed after the document that brings it to at least `block_ids` tokens. Null or empty
    text produces only `end_id`. No rows are dropped: null `doc_id`s sort first, and rows with the same
    `doc_id` are ordered by the CRC-32 of their text to spread them across tasks. Invalid UTF-8 is
    replaced with U+FFFD. Other columns are ignored. The texts are shuffled once and tokenized once.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    arrow_schema = to_arrow_schema(BLOCK_SCHEMA)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        alphabet_size = max(get_encoder().vocabulary_size, end_id + 1)
        for index, (doc_ids, ids, lengths) in enumerate(
            _iter_blocks(get_encoder().encode(batches, end_id), block_ids)
        ):
            row = (
                partition_id,
                index,
                offset,
                len(ids),
                encode_block(ids, alphabet_size),
                doc_ids.to_pylist(),
                lengths,
            )
            yield pa.record_batch([[value] for value in row], arrow_schema)
            offset += len(ids)

    partitioned = (
        select_id_and_utf8_text(docs)
        .withColumn("spread", F.crc32("text"))
        .repartitionByRange("doc_id", "spread")
    )
    sorted_docs = partitioned.sortWithinPartitions("doc_id", "spread", "text")
    sorted_docs.mapInArrow(encode_partition, BLOCK_SCHEMA).write.options(
        compression="snappy", **PARQUET_OPTIONS
    ).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_tokens` as (`doc_id`, `start`, `n_tokens`, `ids`), without shuffling the blocks.

    `start` is the document's token offset in the corpus, and `ids` holds little-endian unsigned 32-bit
    integers. A corrupt block fails the job.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # Collects only one row per writer task.
    partition_ids, sizes = (
        np.array(sorted(blocks.groupBy("part").agg(F.sum("n_ids")).collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    partition_offsets = dict(
        zip(partition_ids.tolist(), lengths_to_offsets(sizes).tolist(), strict=False)
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id, block_offset, payload, doc_ids, lengths in zip(
                *batch.columns, strict=True
            ):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                starts = (
                    partition_offsets[partition_id.as_py()]
                    + block_offset.as_py()
                    + offsets[:-1]
                )
                columns = [
                    doc_ids.values,
                    starts,
                    lengths.values,
                    to_binary(decode_block(payload.as_py()), offsets),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    projected = blocks.select("part", "ids_before", "code", "doc_ids", "lengths")
    return projected.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_blocks(
    chunks: Iterator[_TokenChunk], block_ids: int
) -> Iterator[_TokenChunk]:
    """Rebatch (doc ids, token ids, offsets) into (doc ids, token ids, lengths) of about `block_ids` tokens each."""
    buffer, remaining = [], block_ids

    def build_block() -> _TokenChunk:
        doc_ids, ids, lengths = zip(*buffer, strict=True)
        return pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)

    for doc_ids, ids, offsets in chunks:
        start = 0
        while start < len(doc_ids):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining)), len(doc_ids)
            )
            slice_offsets = offsets[start : stop + 1]
            buffer.append(
                (
                    doc_ids[start:stop],
                    ids[slice_offsets[0] : slice_offsets[-1]],
                    np.diff(slice_offsets),
                )
            )
            remaining = remaining - (slice_offsets[-1] - slice_offsets[0])
            start = stop
            if remaining <= 0:
                yield build_block()
                buffer, remaining = [], block_ids
    if buffer:
        yield build_block()
