"""Personal data (PII) detection by bootstrapping, using only built-in Spark functions.

Strict regexes with checksums produce seeds. Looser regexes produce candidates that need more evidence,
such as a phone number without a country code. The words around both form context patterns, like
"call _". In the bipartite graph of patterns and identifiers, patterns are scored from their identifiers
and candidates from their patterns, alternately, as in Snowball (Agichtein and Gravano, 2000).
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.tables import select_id_and_text
from tillstream.operators.frames import materialize
from tillstream.operators.joins import Dimension, join_dimension

PII_KINDS = ("email", "ip", "card", "phone")

# Penalties on pattern confidence: a prior pseudocount, and the weight of each unconfirmed identifier.
_PRIOR_DOUBT, _CANDIDATE_DOUBT = 1.5, 0.25
_CONTEXT_CHARACTERS = 60
_PATTERN = ["side", "phrase"]
_IDENTIFIER = ["kind", "value"]


class Thresholds(NamedTuple):
    """Minimum `confidence` and `specificity` (fraction of occurrences next to an identifier) to trust a pattern."""

    confidence: float = 0.75
    specificity: float = 0.05
    iterations: int = 4


class _PiiDetector(NamedTuple):
    kind: str
    is_seed: bool
    pattern: str
    accepts: Callable[[Column], Column] = F.isnotnull


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), passes_luhn
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"

# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on any input.
_PII_DETECTORS = (
    _PiiDetector(
        "email",
        True,
        r"(?:(?<![\w.%+-])|\G)[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    _PiiDetector(
        "ip", True, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address
    ),
    _PiiDetector("card", True, r"[0-9](?:[ -]?+[0-9]){13,}+", _is_card),
    _PiiDetector("phone", True, r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    # Candidates: obfuscated or local email addresses, IPv6, masked or mistyped cards, and national phone numbers.
    _PiiDetector(
        "email", False, rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)*+"
    ),
    _PiiDetector(
        "ip",
        False,
        r"\p{XDigit}(?<![\w:].)\p{XDigit}{0,3}+(?::\p{XDigit}{0,4}+){3,7}+(?<!:)(?![\w:])",
    ),
    _PiiDetector(
        "card", False, r"[0-9*](?<![\w*].)(?:[ -]?+[0-9*]){10,17}[ -]?[0-9](?!\w)"
    ),
    _PiiDetector(
        "phone",
        False,
        r"[(0-9](?<![\w+(.-].)(?<![0-9*] .)(?:[ ().-]{0,2}+[0-9]){6,11}+(?![ -]?[0-9]|\w)",
    ),
)


def find_personal_data(
    docs: DataFrame, thresholds: Thresholds | None = None
) -> DataFrame:
    """Return (`doc_id`, `spans`) for every row, including rows with duplicate or null ids.

    A span is (`start`, `kind`, `end`, `is_seed`, `confidence`), with zero-based, end-exclusive code point offsets.
    Spans are sorted by start, then in `PII_KINDS` order. Seeds are the leftmost matches of each kind that
    pass validation, so seeds of different kinds may overlap. A discovered identifier is reported
    wherever it doesn't overlap a seed. A null text has no spans. Other columns are ignored.
    """
    texts = select_id_and_text(docs)
    thresholds = thresholds or Thresholds()
    doc_matches = materialize(
        _find_matches(texts).withColumn("row", F.monotonically_increasing_id())
    )
    mentions = materialize(_extract_mentions(doc_matches))
    discovered = _bootstrap(
        _build_pattern_graph(mentions, texts, thresholds), thresholds
    )
    seeds = mentions.filter("is_seed").withColumn("confidence", F.lit(1.0))
    detections = seeds.unionByName(
        join_dimension(mentions.filter(~F.col("is_seed")), discovered, _IDENTIFIER)
    )

    kind_order = F.array_position(F.lit(list(PII_KINDS)), F.col("kind")).alias("order")
    sorted_spans = F.sort_array(
        F.collect_list(
            F.struct("start", kind_order, "kind", "end", "is_seed", "confidence")
        )
    )
    spans = detections.groupBy("row").agg(
        F.transform(sorted_spans, lambda span: span.dropFields("order")).alias("spans")
    )
    joined = doc_matches.select("doc_id", "row").join(spans, "row", "left")
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _find_matches(texts: DataFrame) -> DataFrame:
    """Return (`doc_id`, `matches`): each detector's matches, with context words and the gap since its previous match."""
    text = F.col("text")
    value_exprs = {}
    gap_exprs = {}
    matches = []
    # Prefilter on the characters each kind requires, which is much cheaper than running its regexes.
    flagged = texts.withColumn("has_digit", text.rlike("[0-9]"))
    prefilters = dict.fromkeys(PII_KINDS, F.col("has_digit")) | {
        "email": text.contains("@") | text.contains("at]") | text.contains("at)"),
        "ip": F.col("has_digit") | text.contains(":"),
    }
    for index, detector in enumerate(_PII_DETECTORS):
        values_col = f"values_{index}"
        gaps_col = f"gaps_{index}"
        value_exprs[values_col] = F.regexp_extract_all(
            F.when(prefilters[detector.kind], text).otherwise(""),
            F.lit(detector.pattern),
            0,
        )
        gap_exprs[gaps_col] = F.when(
            F.size(values_col) > 0, F.split("text", detector.pattern)
        )
        matches.append(_add_match_context(index, F.col(values_col), F.col(gaps_col)))
    return (
        flagged.withColumns(value_exprs)
        .withColumns(gap_exprs)
        .select("doc_id", F.concat(*matches).alias("matches"))
    )


def _add_match_context(detector_index: int, values: Column, gaps: Column) -> Column:
    def build_match(value: Column, index: Column) -> Column:
        before = F.get(gaps, index)
        after = F.get(gaps, index + 1)
        context_chars = F.lit(_CONTEXT_CHARACTERS)
        fields = {
            "finder": F.lit(detector_index),
            "index": index,
            "gap": F.length(before),
            "value": value,
            "accepted": _PII_DETECTORS[detector_index].accepts(value),
            "before": F.slice(F.reverse(_words(F.right(before, context_chars))), 1, 2),
            "after": F.get(_words(F.left(after, context_chars)), 0),
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    return F.transform(values, build_match)


def _extract_mentions(doc_matches: DataFrame) -> DataFrame:
    """Return one row per seed and per candidate that overlaps no seed, with its span and context patterns."""
    end = F.sum(F.col("gap") + F.length("value")).over(
        Window.partitionBy("row", "finder").orderBy("index")
    )
    spans = (
        doc_matches.select("row", F.inline("matches"))
        .repartition("row")
        .withColumn("end", end)
        .filter("accepted")
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn(
            "kind",
            F.get(F.lit([detector.kind for detector in _PII_DETECTORS]), "finder"),
        )
        .withColumn(
            "is_seed",
            F.get(F.lit([detector.is_seed for detector in _PII_DETECTORS]), "finder"),
        )
    )
    doc_window = Window.partitionBy("row")
    is_seed = F.col("is_seed")
    overlaps_prev_seed = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    ) > F.col("start")
    overlaps_next_seed = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    ) < F.col("end")
    prev_word = F.get("before", 0)
    second_prev_word = F.get("before", 1)
    phrases = [
        ("before", prev_word),
        ("before", F.concat(second_prev_word, F.lit(" "), prev_word)),
        ("after", F.col("after")),
    ]
    patterns = F.array(
        *(
            F.struct(F.lit(side).alias("side"), phrase.alias("phrase"))
            for side, phrase in phrases
        )
    )
    return (
        spans.withColumn(
            "overlaps",
            F.coalesce(overlaps_prev_seed | overlaps_next_seed, F.lit(False)),
        )
        .filter(is_seed | ~F.col("overlaps"))
        .select(
            "row", "start", "end", *_IDENTIFIER, "is_seed", patterns.alias("patterns")
        )
    )


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return the edges between identifiers and the patterns that could meet the thresholds for their kind.

    `rivals` counts a pattern's identifiers of other kinds. Duplicate mentions collapse into one edge.
    """
    occurrences = mentions.select(*_IDENTIFIER, "is_seed", F.inline("patterns")).filter(
        F.isnotnull("phrase")
    )
    edges = materialize(
        occurrences.groupBy(*_PATTERN, *_IDENTIFIER, "is_seed").agg(
            F.count("*").alias("uses")
        )
    )
    counts_by_kind = edges.groupBy(*_PATTERN, "kind").agg(
        F.count("*").alias("own"), F.sum("uses").alias("uses")
    )
    pattern_stats = counts_by_kind.withColumn(
        "rivals", F.sum("own").over(Window.partitionBy(_PATTERN)) - F.col("own")
    )
    eligible_patterns = Dimension.of(
        pattern_stats.filter(
            _confidence(F.col("own"), F.lit(0)) >= thresholds.confidence
        )
    )

    # Filter out phrases like "the", which precede many identifiers only because they are common in the corpus.
    words = texts.select(_words(F.col("text")).alias("words"))
    exploded_words = words.select(
        "words", F.posexplode_outer("words").alias("place", "word")
    )
    bigram = F.concat(F.get("words", F.col("place") - 1), F.lit(" "), F.col("word"))
    phrases = exploded_words.select(F.explode(F.array("word", bigram)).alias("phrase"))
    corpus_counts = (
        join_dimension(phrases, eligible_patterns, "phrase", "left_semi")
        .groupBy("phrase")
        .count()
    )
    specific_patterns = eligible_patterns.rows.join(corpus_counts, "phrase").filter(
        F.col("uses") >= thresholds.specificity * F.col("count")
    )
    return materialize(
        join_dimension(
            edges,
            specific_patterns.select(*_PATTERN, "kind", "rivals"),
            [*_PATTERN, "kind"],
        )
    )


def _confidence(support: Column, unconfirmed: Column) -> Column:
    return support / (
        support + F.col("rivals") + _CANDIDATE_DOUBT * unconfirmed + _PRIOR_DOUBT
    )


def _bootstrap(graph: DataFrame, thresholds: Thresholds) -> Dimension:
    """Return (`kind`, `value`, `confidence`) for the candidates that occur with a trusted pattern."""
    candidates = graph.filter(~F.col("is_seed"))
    discovered = Dimension.of(
        candidates.select(*_IDENTIFIER, F.lit(0.0).alias("confidence")).limit(0)
    )
    identifier_confidence = F.when(F.col("is_seed"), 1.0).otherwise(
        F.zeroifnull("confidence")
    )
    for _ in range(thresholds.iterations):
        trusted_patterns = (
            join_dimension(graph, discovered, _IDENTIFIER, "left")
            .groupBy(*_PATTERN, "kind", "rivals")
            .agg(
                _confidence(
                    F.sum(identifier_confidence), F.sum(1 - identifier_confidence)
                ).alias("confidence")
            )
            .filter(F.col("confidence") >= thresholds.confidence)
        )
        matched_candidates = join_dimension(
            candidates, trusted_patterns.drop("rivals"), [*_PATTERN, "kind"]
        )
        prev_count = discovered.count
        discovered = Dimension.of(
            matched_candidates.groupBy(_IDENTIFIER).agg(
                F.max("confidence").alias("confidence")
            )
        )
        if discovered.count == prev_count:
            break
    return discovered
