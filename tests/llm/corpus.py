"""Small test corpora. All texts are synthetic."""

import os
import random
import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

Row = tuple[int | None, str | None]

_SYLLABLES = ("ka", "lo", "mi", "ter", "us", "én", "bra", "on", "sch", "ül", "ve", "di")


def words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


# Nulls, empty and blank texts, ties, a duplicate row, a duplicate id, extreme ids, unusual characters, a long text.
EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r "),
    (4, "One"),
    (5, "Same words here, in the same order"),
    (6, "Same  words here,\nin the same\torder"),
    (7, "SAME words here, in the same order"),
    (8, "said twice over, word for word"),
    (8, "said twice over, word for word"),
    (9, "one id with this text"),
    (9, "and with quite another text as well"),
    (None, "a row that has no id at all"),
    (-(2**63), "Ünï cödé 漢字 かな 　 🙂 \x00   \u0085 end "),
    (2**63 - 1, "it's <|endoftext|>  they'll   say\n\n"),
    (10, generate_text(30_000, seed=1)),
    (11, "x" * 20_000),
]

# A third of the rows have a null id, and another third share a single id.
SKEWED_ID_ROWS: list[Row] = [
    ((None, 1500, i)[i % 3], generate_text(5, i)) for i in range(3000)
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "hash",
        "content",
        "size",
        "shard",
        "slot",
        "order",
        "range",
        "start",
        "length",
        "ids",
        "offset",
    ),
    *(
        "score",
        "quality",
        "statistics",
        "count",
        "keep_id",
        "component_id",
        "n_words",
        "spans",
        "node",
        "a.b`c",
    ),
)


def make_docs_df(
    spark: SparkSession, rows: list[Row], partitions: int = 3
) -> DataFrame:
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def sort_by_id(rows: list[Row]) -> list[Row]:
    def sort_key(row: Row) -> tuple:
        text = (row[1] or "").encode()
        return row[0] is not None, row[0] or 0, zlib.crc32(text), text

    return sorted(rows, key=sort_key)


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def reference_token_ids(text: str | None, end_id: int) -> list[int]:
    """Encode the whole text directly with the `tokenizers` library and append `end_id`."""
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()
