"""Near-duplicate detection using the connected components of an exact Jaccard self-join on word shingles.

1. Prune sets with too many unique shingles (found in no other set) to reach the threshold, then
   deduplicate identical texts, keeping one representative.
2. Split each set into `pigeonhole` segments and count the sets that contain each subset. Each set
   keeps enough of its rarest subsets to guarantee that matching sets share at least one.
3. Assign each subset to the canopy of its leader set, so near duplicates that share many subsets
   are grouped only once. Each task indexes a canopy, probes it and verifies the candidates.
4. Split canopies too large for one task into blocks, replicating the most typical set (the hub) to each.
   This connects a large duplicate cluster in linear time. Only sets outside it are compared across blocks.

No step introduces false negatives, and hash collisions can only add candidates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.arrays import to_lists
from tillstream.llm.pigeonhole import iter_bands, merge_components
from tillstream.llm.shingles import JaccardConfig, build_shingle_sets
from tillstream.llm.tables import select_id_and_text, row_as_struct
from tillstream.llm.texts import make_text_udf
from tillstream.operators.frames import materialize, materialize_with_metrics
from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import Dimension, hot_keys, join_dimension
from tillstream.session import get_shuffle_partitions

NEAR_DUPLICATE = JaccardConfig(words=5, percent=80)
BLOCK_SHINGLES = 200_000

# Fixed per-set weight added to the shingle count, which limits how many tiny sets fit in a block.
_SET_OVERHEAD = 100
_MIN_BLOCK_SHINGLES = 10_000
_FINGERPRINT_BITS = 48
_MEMBER_COLUMNS = ("canopy", "set_id", "cost", "sharable", "label")
_BANDS_SCHEMA = "array<struct<band: int, spare: int, subsets: array<long>>>"


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardConfig = NEAR_DUPLICATE,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return (`doc_id`, `n_shingles`, `component_id`) per row, identifying each component by its minimum id.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than one shingle
    yields a single shingle; a null or blank text yields none and never matches. Rows that share an id
    are treated as one document with the union of their matches. A row with a null id never matches
    and has a null component. Other columns are ignored. `block_shingles` only affects task size.
    """
    shingle_counts, roots = _similarity_join(docs, similarity, block_shingles)
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    return join_dimension(shingle_counts, roots, "doc_id", "left").select(
        "doc_id", "n_shingles", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = NEAR_DUPLICATE
) -> DataFrame:
    """Return, unchanged, the rows whose id is null or is the minimum in its component."""
    _, roots = _similarity_join(docs, similarity, BLOCK_SHINGLES)
    rows = docs.select(
        row_as_struct(docs), F.col("doc_id").cast("long").alias("doc_id")
    )
    return join_dimension(rows, roots, "doc_id", "left_anti").select("row.*")


def _similarity_join(
    docs: DataFrame, similarity: JaccardConfig, block_shingles: int
) -> tuple[DataFrame, Dimension]:
    """Return (`doc_id`, `n_shingles`) per row, and (`doc_id`, `root`) for documents connected to a smaller id."""
    if similarity.words < 1 or not 0 < similarity.percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be 1 to 100 percent"
        )
    # A sample of the shingle hash space reveals enough unique shingles to prune most sets.
    sample_fraction = min(1.0, (100 - similarity.percent) / 60 + 0.01)
    prefiltered = _prune_by_overlap_bound(
        select_id_and_text(docs), "doc_id", similarity, sample_fraction
    )
    candidates = prefiltered.filter(F.isnotnull("text") & F.isnotnull("doc_id"))
    representatives = candidates.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    distinct_texts = materialize(
        representatives.withColumn("set_id", F.monotonically_increasing_id())
    )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    exact_matches = join_dimension(
        candidates.select(digest, "doc_id"),
        distinct_texts.select(digest, F.col("doc_id").alias("root")),
        "digest",
    )

    sets = _prune_by_overlap_bound(distinct_texts, "set_id", similarity, 1.0).filter(
        F.isnotnull("text")
    )
    members, max_blocks = _build_canopies(sets, similarity, block_shingles)
    blocks = members.withColumnRenamed("doc_id", "label").select(
        *_MEMBER_COLUMNS, _explode_member_blocks()
    )
    roots = _find_component_roots(
        _links_within(blocks, sets, similarity).union(exact_matches.drop("digest"))
    )
    if max_blocks > 1:
        tiles = _build_comparison_tiles(
            members.filter(F.col("blocks") > 1), roots, similarity, block_shingles
        )
        cross_block_edges = Dimension.of(_links_within(tiles, sets, similarity))
        roots = (
            _find_component_roots(cross_block_edges.rows.union(roots.rows))
            if cross_block_edges.count
            else roots
        )
    return prefiltered.select("doc_id", "n_shingles"), roots


def _find_component_roots(edges: DataFrame) -> Dimension:
    return Dimension.of(connected_components(edges).toDF("doc_id", "root"))


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Truncate hashes to reduce shuffle size. The rare collisions don't affect correctness."""
    return (hashes >> np.uint64(64 - _FINGERPRINT_BITS)).astype(np.int64)


def _prune_by_overlap_bound(
    rows: DataFrame, key: str, similarity: JaccardConfig, sample_fraction: float
) -> DataFrame:
    """Add `n_shingles` and the overlap upper bound `sharable`; set `text` to null if the bound rules out a match."""

    def sample_fingerprints(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, similarity.words)
        fingerprints = _fingerprints(sets.hashes)[sets.members]
        sampled_indices = np.flatnonzero(
            fingerprints < int(sample_fraction * 2**_FINGERPRINT_BITS)
        )
        return to_lists(
            fingerprints[sampled_indices],
            np.searchsorted(sampled_indices, sets.offsets),
        )

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(build_shingle_sets(texts, similarity.words).sizes)

    shingles = rows.select(
        key,
        F.explode(make_text_udf(sample_fingerprints, "array<long>")("text")).alias(
            "shingle"
        ),
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        F.count("*").alias("sets"), F.min(key).alias(key)
    )
    unique_flags = (
        doc_frequencies.filter(F.col("sets") == 1)
        .select(key, "sets")
        .union(rows.select(key, F.lit(0)))
    )
    unique_counts = unique_flags.groupBy(key).agg(
        F.sum("sets").alias("private"), F.count_if(F.col("sets") == 0).alias("rows")
    )
    # Skip duplicate keys, whose counts can't be attributed to a single row.
    with_counts = join_dimension(
        rows, unique_counts.filter(F.col("rows") == 1).drop("rows"), key, "left"
    )
    size = F.col("n_shingles")
    overlap_bound = F.col("n_shingles") - F.zeroifnull("private")
    return materialize(
        with_counts.withColumn(
            "n_shingles", make_text_udf(count_shingles, "long")("text")
        )
        .withColumn(
            "text",
            F.when(
                (size > 0) & similarity.links(overlap_bound, size, overlap_bound),
                F.col("text"),
            ),
        )
        .withColumn("sharable", overlap_bound)
        .drop("private")
    )


def _build_canopies(
    sets: DataFrame, similarity: JaccardConfig, block_shingles: int
) -> tuple[DataFrame, int]:
    """Return one row per member of each canopy with at least two sets, and the maximum `blocks` of any canopy."""

    def compute_bands(texts: pa.Array) -> pa.Array:
        rows = [[] for _ in range(len(texts))]
        for band in iter_bands(build_shingle_sets(texts, similarity.words), similarity):
            for set_index, num_probes, subsets in zip(
                band.sets, band.probes, _fingerprints(band.subsets), strict=True
            ):
                rows[set_index].append(
                    (band.number, len(subsets) - num_probes, subsets)
                )
        band_type = pa.struct(
            {"band": pa.int32(), "spare": pa.int32(), "subsets": pa.list_(pa.int64())}
        )
        return pa.array(rows, pa.list_(band_type))

    # The leader is the set with the lowest percentage of unique shingles: the original in a duplicate cluster.
    unique_percent = F.ceil(100 * (1 - F.col("sharable") / F.col("n_shingles")))
    rank = (F.shiftleft(unique_percent, 56) + F.col("set_id")).alias("rank")
    bands = materialize(
        sets.select(rank, F.inline(make_text_udf(compute_bands, _BANDS_SCHEMA)("text")))
    )
    postings = _with_posting_list_stats(
        bands.select("rank", "band", "spare", F.explode("subsets").alias("subset"))
    )
    cost_desc_window = Window.partitionBy("rank", "band").orderBy(
        F.desc("cost"), "subset"
    )
    assignments = (
        postings.filter(F.col("cost") > 1)
        .repartition("rank")
        .withColumn("place", F.row_number().over(cost_desc_window))
        .filter(F.col("place") > F.col("spare"))
        .groupBy("rank", "canopy")
        .agg(F.sum("cost").alias("cost"))
        .select((F.col("rank") % 2**56).alias("set_id"), "canopy", "cost")
    )
    members, weight_metrics = materialize_with_metrics(
        assignments.join(sets.drop("text"), "set_id"), weight=_total_weight()
    )
    # Use smaller blocks when there isn't enough data to fill one per shuffle partition.
    weight_per_partition = (weight_metrics["weight"] or 0) // get_shuffle_partitions(
        sets.sparkSession
    )
    block_shingles = min(block_shingles, max(weight_per_partition, _MIN_BLOCK_SHINGLES))
    # The hub is the most typical set: the one with the fewest rare subsets, and so the highest cost.
    hub = F.max(F.struct("cost", "set_id"))["set_id"].alias("hub")
    num_blocks = _blocks_needed(block_shingles).alias("blocks")
    canopies = members.groupBy("canopy").agg(num_blocks, hub, F.count("*").alias("n"))
    members, block_metrics = materialize_with_metrics(
        join_dimension(members, canopies.filter(F.col("n") > 1).drop("n"), "canopy"),
        blocks=F.max("blocks"),
    )
    return members, block_metrics["blocks"] or 0


def _with_posting_list_stats(postings: DataFrame) -> DataFrame:
    """Add the length (`cost`) and the leader (`canopy`) of each subset's posting list, in one shuffle.

    Hot subsets are pre-aggregated so that their postings can be salted across partitions to avoid skew.
    """
    (is_hot,), aggregates = hot_keys(postings, ["subset"]), {
        "cost": F.count("*"),
        "canopy": F.min("rank"),
    }
    hot_stats = (
        postings.filter(is_hot)
        .groupBy("subset")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    salted = postings.withColumn("salt", F.when(is_hot, F.col("rank")))
    subset_window = Window.partitionBy("subset", "salt")
    joined = salted.repartition("subset", "salt").join(
        F.broadcast(hot_stats), "subset", "left"
    )
    return joined.withColumns(
        {
            name: F.coalesce(name, expr.over(subset_window))
            for name, expr in aggregates.items()
        }
    )


def _total_weight() -> Column:
    return F.sum(F.col("n_shingles") + _SET_OVERHEAD)


def _blocks_needed(block_shingles: int) -> Column:
    """Return an aggregate for the block count, capped so that blocks average a few sets even when sets are large."""
    return F.ceil(F.least(_total_weight() / block_shingles, F.count("*") / 4))


def _assign_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), blocks)


def _all_blocks(blocks: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)


def _explode_member_blocks() -> Column:
    is_hub = F.col("set_id") == F.col("hub")
    return F.explode(
        F.when(is_hub, _all_blocks("blocks")).otherwise(
            F.array(_assign_block("blocks"))
        )
    ).alias("tile")


def _build_comparison_tiles(
    members: DataFrame, roots: Dimension, similarity: JaccardConfig, block_shingles: int
) -> DataFrame:
    """Build tiles that pair each block of a canopy's outliers with each block of their candidate matches.

    Outliers are the sets outside the canopy's largest component.
    """
    labelled = join_dimension(members, roots, "doc_id", "left").withColumn(
        "label", F.coalesce("root", "doc_id")
    )
    labelled = materialize(labelled.select(*_MEMBER_COLUMNS, "n_shingles"))
    size = F.col("n_shingles")
    overlap_bound = F.col("sharable")
    bounds = F.min(size).alias("least_size"), F.max(overlap_bound).alias(
        "most_sharable"
    )
    can_match = similarity.links(
        F.least(overlap_bound, "most_sharable"), size, F.col("least_size")
    )

    components = labelled.groupBy("canopy", "label").agg(
        F.count("*").alias("sets"),
        F.min(size).alias("n_shingles"),
        F.max(overlap_bound).alias("sharable"),
    )
    largest_components = components.groupBy("canopy").agg(
        F.max(F.struct("sets", "label"))["label"].alias("crowd"), *bounds
    )
    outside_largest = join_dimension(labelled, largest_components, "canopy").filter(
        (F.col("label") != F.col("crowd")) & can_match
    )
    outliers = materialize(outside_largest.select(labelled.columns))
    outlier_stats = outliers.groupBy("canopy").agg(
        _blocks_needed(block_shingles).alias("rows"), *bounds
    )
    candidates = materialize(
        join_dimension(labelled, outlier_stats, "canopy")
        .filter(can_match)
        .select(*labelled.columns, "rows")
    )
    grids = Dimension.of(
        candidates.groupBy("canopy", "rows").agg(
            _blocks_needed(block_shingles).alias("columns")
        )
    )

    def assign_tiles(df: DataFrame, row: Column, column: Column) -> DataFrame:
        with_coords = (
            join_dimension(df, grids, "canopy")
            .withColumn("row", row)
            .withColumn("column", column)
        )
        return with_coords.select(
            *_MEMBER_COLUMNS,
            (F.col("row") * F.col("columns") + F.col("column")).alias("tile"),
        )

    outlier_tiles = assign_tiles(
        outliers, _assign_block("rows"), F.explode(_all_blocks("columns"))
    )
    candidate_tiles = assign_tiles(
        candidates.drop("rows"),
        F.explode(_all_blocks("rows")),
        _assign_block("columns"),
    )
    return outlier_tiles.union(candidate_tiles).distinct()


def _links_within(
    tiles: DataFrame, sets: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Return the (`doc_id`, `root`) edges of each tile's spanning forest, so a tile emits fewer edges than sets."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("cost", "descending")])
        labels = tile["label"].to_numpy()
        overlap_bounds = tile["sharable"].to_numpy()
        roots = merge_components(
            build_shingle_sets(tile["text"].combine_chunks(), similarity.words),
            similarity,
            labels,
            overlap_bounds,
        )
        return pa.table(
            {"doc_id": labels[roots != labels], "root": roots[roots != labels]}
        )

    with_texts = tiles.join(sets.select("set_id", "text"), "set_id")
    return with_texts.groupBy("canopy", "tile").applyInArrow(
        build_spanning_forest, "doc_id long, root long"
    )
