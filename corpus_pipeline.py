"""Pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` Parquet tables. Every stage except the last filters documents without modifying them.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.exact_dedup import drop_exact_duplicates
from tillstream.llm.near_duplicates import drop_near_duplicates
from tillstream.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tillstream.llm.plans import SEQUENCE_END_ID
from tillstream.llm.quality import drop_low_quality, fit_quality_model
from tillstream.llm.tables import (
    PARQUET_OPTIONS,
    read_table,
    write_intermediate_table,
    get_or_compute_table,
)
from tillstream.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop the documents it rejects."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the document with the smallest id."""
    return drop_exact_duplicates(docs)


def deduplicate_fuzzy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids, checksum and position. `assemble_sequences` concatenates and pads the chunks."""
    return pack_chunks(chunk_documents(docs, SEQUENCE_END_ID)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", deduplicate_exact),
    ("near_dedup", deduplicate_fuzzy),
    ("decontamination", decontaminate),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_intermediate_table(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work: str) -> DataFrame:
    """Like `run`, but checkpoint each stage's output in `work` and skip completed stages.

    Use a separate `work` directory for each input: changes to the tables in `sf_dir` are not detected.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = get_or_compute_table(
            spark, work, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus into training sequences."
    )
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--work",
        help="keep the stages' results here, and go on after the last finished one",
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    chunks_df = (
        run_with_checkpoints(spark, args.data, args.work)
        if args.work
        else run(spark, args.data)
    )
    assemble_sequences(chunks_df, pad_id=SEQUENCE_END_ID).write.options(
        **PARQUET_OPTIONS
    ).parquet(args.output)


if __name__ == "__main__":
    main()
