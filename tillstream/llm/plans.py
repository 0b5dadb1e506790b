"""Predefined corpus jobs with the signature `(spark, data_dir) -> DataFrame`.

`data_dir` contains `documents` (doc_id, text), `pages` (page_id, url, html), `labels` (doc_id,
quality) and `benchmark` (item_id, text), each as `<name>.parquet`. Each job applies one operator
to a whole table and reports on every row, with digests in place of long texts and id arrays.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.decontamination import find_contamination
from tillstream.llm.exact_dedup import find_exact_duplicates
from tillstream.llm.language_model import fit_language_model, score_texts
from tillstream.llm.main_text import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
    starter_pages,
)
from tillstream.llm.near_duplicates import find_near_duplicates
from tillstream.llm.packing import chunk_documents, pack_chunks
from tillstream.llm.personal_data import PII_KINDS, find_personal_data
from tillstream.llm.quality import MIN_QUALITY_SCORE, fit_quality_model, score_quality
from tillstream.llm.sharding import assign_shards
from tillstream.llm.tables import (
    sample_by_hash,
    assign_fold,
    select_id_and_text,
    read_table,
)
from tillstream.llm.token_files import read_tokens, write_tokens
from tillstream.operators.frames import materialize
from tillstream.sources.workspace import new_workspace

SHARDS = 16
SELF_LABELLED_PAGES = 300

# Number of document folds per model. One fold is held out from training for evaluation.
QUALITY_NUM_FOLDS = 3
LANGUAGE_MODEL_NUM_FOLDS = 5

# End-of-document token ids for token files and packed sequences.
FILE_END_ID = 0
SEQUENCE_END_ID = 1

# DuckDB reference query for `exact_copies`, used by the tests.
EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same AS (PARTITION BY content)
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the seed spans."""

    def format_spans(col_name: str) -> Column:
        return F.array_join(
            F.transform(
                col_name, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_seeds(kind: str) -> Column:
        return (
            F.size(F.filter("seeds", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = find_personal_data(_read_documents(spark, data_dir))
    return pii_df.withColumn(
        "seeds", F.filter("spans", lambda span: span.is_seed)
    ).select(
        "doc_id",
        *map(count_seeds, PII_KINDS),
        F.sha2(format_spans("seeds"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        (F.size("spans") - F.size("seeds")).cast("long").alias("n_discovered"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, training on common layouts and a sample of pages labelled by their markup."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    labelled_df = materialize(
        label_by_markup(sample_by_hash(pages, "page_id", SELF_LABELLED_PAGES))
    )
    extracted_df = extract_main_text(
        pages, fit_extractor(labelled_df.union(starter_pages(spark)))
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, from a model fitted on the training folds."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(QUALITY_NUM_FOLDS)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model fitted on the training folds."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(LANGUAGE_MODEL_NUM_FOLDS)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.lexicon.tokens).cast("long").alias("train_tokens")
    scores_df = score_texts(docs, model).withColumn("held_out", held_out)
    return scores_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items they match."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the minimum id in its connected component of near duplicates."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy kept by exact deduplication on whitespace-normalized text."""
    duplicates_df = find_exact_duplicates(_read_documents(spark, data_dir))
    return duplicates_df.withColumn("text_sha256", F.sha2("content", 256)).drop(
        "content"
    )


def token_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token blocks, read them back and return each document's location."""
    output_dir = new_workspace(spark, "tokens").location
    write_tokens(_read_documents(spark, data_dir), output_dir, FILE_END_ID)
    return _with_checksum(read_tokens(spark, output_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of sixteen contiguous shards of roughly equal byte size.

    `law` names the balancing metric. Adding a shard would move every boundary, so `grown_shard` is null.
    """
    return assign_shards(_read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        F.crc32("text").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokenized corpus into 2048-token sequences and return each chunk's position."""
    packed_df = pack_chunks(
        _with_checksum(
            chunk_documents(_read_documents(spark, data_dir), SEQUENCE_END_ID)
        )
    )
    return packed_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_id_and_text(read_table(spark, data_dir, "documents"))


def _is_held_out(num_folds: int) -> Column:
    return assign_fold(num_folds) == 1


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
