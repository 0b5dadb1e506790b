"""Main text extraction for web pages, using a linear-chain conditional random field (CRF) over leaf blocks."""

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from tillstream.llm.chain_crf import ChainCrf, Step, fit_chain_crf
from tillstream.llm.html_blocks import (
    ROLE_KEYWORDS,
    Block,
    Element,
    extract_leaf_blocks,
)
from tillstream.llm.page_layouts import generate_labelled_layouts
from tillstream.llm.tables import sample_by_hash
from tillstream.llm.texts import make_text_udf
from tillstream.operators.frames import create_local_df
from tillstream.schemas import build_schema

# A page with one label per block from `extract_leaf_blocks`: true for main text.
LABELLED_PAGE_SCHEMA = build_schema(html="string").add(
    "labels", ArrayType(BooleanType())
)

MAX_TRAINING_PAGES = 1000
MAX_TRAINING_BLOCKS = 300

_ARTICLE_TAGS = frozenset({"<article>", "<main>"})
_HEADER_MARKERS = frozenset({"<header>", "header"})
_BOILERPLATE_MARKERS = frozenset(
    {
        "<aside>",
        "<button>",
        "<dialog>",
        "<footer>",
        "<form>",
        "<menu>",
        "<nav>",
        "hidden",
        *ROLE_KEYWORDS,
    }
) - {"content", "header"}
_BOILERPLATE_WORDS = re.compile(
    r"©|\b(?:advertisement|comments?|cookies?|privacy|reply|sign in|sponsored|subscribe)\b"
)

# CRF transition types: how a block relates to the previous block.
_SIBLINGS, _SAME_PART, _OTHER_PART = _LINKS = range(3)
_CHAIN_ARROW_TYPE = pa.list_(
    pa.struct({"features": pa.list_(pa.string()), "link": pa.int32()})
)


def extract_main_text(pages: DataFrame, model: ChainCrf) -> DataFrame:
    """Add or replace `text` with the space-joined blocks of `html` that `model` classifies as main text.

    `text` is empty if the page is null or has no such blocks. Each page is parsed independently and
    in full, even if long or malformed, with no shuffle. Invalid UTF-8 bytes are replaced with U+FFFD.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = []
        for html in html_batch.to_pylist():
            blocks = extract_leaf_blocks(html)
            labels = model.decode(extract_block_features(blocks))
            texts.append(
                " ".join(
                    block.text
                    for block, is_main in zip(blocks, labels, strict=True)
                    if is_main
                )
            )
        return pa.array(texts, pa.string())

    return pages.withColumn(
        "text", make_text_udf(extract_batch, "string")(_valid_html())
    )


def fit_extractor(
    labelled_pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> ChainCrf:
    """Train on a sample of at most `max_pages` `LABELLED_PAGE_SCHEMA` rows that have 1 to `max_blocks` labels."""

    def featurize_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_block_features(extract_leaf_blocks(html))[: max_blocks + 1]
                for html in html_batch.to_pylist()
            ],
            _CHAIN_ARROW_TYPE,
        )

    chain = make_text_udf(
        featurize_batch, "array<struct<features: array<string>, link: int>>"
    )(_valid_html())
    sample = sample_by_hash(
        labelled_pages.filter(F.size("labels").between(1, max_blocks)),
        "html",
        max_pages,
    )
    examples = sample.select(chain, "labels").collect()
    if any(len(steps) != len(labels) or None in labels for steps, labels in examples):
        raise ValueError("a labelled page needs one label for each of its leaf blocks")
    return fit_chain_crf(examples, len(_LINKS))


def starter_pages(spark: SparkSession, count: int = 600) -> DataFrame:
    """Return synthetic `LABELLED_PAGE_SCHEMA` rows of common layouts to seed or supplement a training set."""
    return create_local_df(
        spark, generate_labelled_layouts(count), LABELLED_PAGE_SCHEMA
    )


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Derive `LABELLED_PAGE_SCHEMA` rows from semantic markup. Pages without an article or main tag get no labels."""

    def label_batch(html_batch: pa.Array) -> pa.Array:
        labels = (
            [_is_marked_as_main(block.element) for block in extract_leaf_blocks(html)]
            for html in html_batch.to_pylist()
        )
        return pa.array(
            [page_labels if any(page_labels) else [] for page_labels in labels],
            pa.list_(pa.bool_()),
        )

    return pages.select(
        "html",
        make_text_udf(label_batch, "array<boolean>")(_valid_html()).alias("labels"),
    )


def extract_block_features(blocks: list[Block]) -> list[Step]:
    """Build each block's CRF features from its ancestors' tags and names, its text, and its position on the page."""
    if not blocks:
        return []
    title_index = _find_title_index(blocks)
    has_main_markup = any(_is_marked_as_main(block.element) for block in blocks)
    content_root = _find_content_root(blocks, title_index)
    chain = []
    prev_section = None
    typical_paragraph = _find_typical_paragraph(
        blocks[content_root.first_block : content_root.end_block]
    )
    root_kind = "titled" if content_root.first_block == title_index else "plain"
    for index, (text, link_density, element) in enumerate(blocks):
        region = (
            "core"
            if content_root.holds(index)
            else "before" if index < content_root.first_block else "after"
        )
        size_bucket = min((text.count(" ") + 1).bit_length(), 7)
        depth_delta = max(min(element.depth - typical_paragraph.depth, 2), -1)
        style_matches = (
            element.style == typical_paragraph.style,
            element.parent.style in (None, typical_paragraph.parent.style),
        )
        features = [
            *sorted(element.marks),
            f"tag {element.tag}",
            f"parent {element.parent.tag}",
            f"{region} at depth {max(min(element.depth - content_root.depth, 4), -1)} of a {root_kind} core",
            f"{region} as {'usual tag' if element.tag == typical_paragraph.tag else element.tag} {depth_delta} deeper than usual",
            f"{region} styled alike {style_matches}",
            f"size {size_bucket}",
            f"links {round(4 * link_density)}",
            (
                "untitled"
                if title_index is None
                else (
                    "title"
                    if index == title_index
                    else f"below title {index > title_index}"
                )
            ),
        ]
        flags = {
            "side matter": not _BOILERPLATE_MARKERS.isdisjoint(element.marks),
            "outside the declared article": has_main_markup
            and not _is_marked_as_main(element),
            f"usual paragraph {region} {root_kind}": element.tag
            == typical_paragraph.tag
            and all(style_matches)
            and not depth_delta,
            "beside controls": element.has_controls or element.parent.has_controls,
            "beside the title": title_index is not None
            and element.parent is blocks[title_index].element.parent,
            "ends a sentence": text[-1] in ".!?",
            "notice words": size_bucket < 7 and _BOILERPLATE_WORDS.search(text.lower()),
        }
        section = region, element.marks, link_density > 0.7
        same_parent = element.parent is blocks[index - 1].element.parent
        transition = (
            _OTHER_PART
            if section != prev_section
            else _SIBLINGS if same_parent else _SAME_PART
        )
        chain.append(
            (features + [name for name, is_set in flags.items() if is_set], transition)
        )
        prev_section = section
    return chain


def _valid_html() -> Column:
    return F.make_valid_utf8("html")


def _is_marked_as_main(element: Element) -> bool:
    is_byline = element.tag != "h1" and not _HEADER_MARKERS.isdisjoint(element.marks)
    return (
        not _ARTICLE_TAGS.isdisjoint(element.marks)
        and _BOILERPLATE_MARKERS.isdisjoint(element.marks)
        and not is_byline
    )


def _find_title_index(blocks: list[Block]) -> int | None:
    """Return the index of the heading that starts a marked-up article, or else the last h1 (logos come earlier)."""
    headings = [
        (index, block.element)
        for index, block in enumerate(blocks)
        if block.element.tag in ("h1", "h2")
    ]
    last_h1_index = max(
        (index for index, element in headings if element.tag == "h1"), default=None
    )
    first_main_index = next(
        (
            index
            for index, block in enumerate(blocks)
            if _is_marked_as_main(block.element)
        ),
        None,
    )
    return first_main_index if first_main_index in dict(headings) else last_h1_index


def _find_content_root(blocks: list[Block], title_index: int | None) -> Element:
    """Return the element with the highest body text score, boosting those that contain the block after the title."""
    scores: dict[Element, float] = defaultdict(float)
    for index, block in enumerate(blocks):
        element, score = block.element, _body_text_score(block)
        # An element that spans several blocks is its own container; a single paragraph uses its parent.
        container = (
            element
            if element.holds(index - 1) or element.holds(index + 1)
            else element.parent
        )
        for ancestor, weight in (
            (element, 0.3),
            (container, 1),
            (container.parent, 0.7),
        ):
            scores[ancestor] += (
                weight
                * score
                * (1 if ancestor.tag not in ("", "html", "body") else 0.4)
            )
    after_title_index = -1 if title_index is None else title_index + 1
    return max(
        scores,
        key=lambda element: scores[element]
        * (6 if element.holds(after_title_index) else 1),
    )


def _body_text_score(block: Block) -> float:
    return (
        len(block.text)
        * (1 - block.link_share)
        * (1 if _BOILERPLATE_MARKERS.isdisjoint(block.element.marks) else 0.02)
    )


def _find_typical_paragraph(blocks: list[Block]) -> Element:
    """Return an element whose (tag, style, depth) has the most body text, weighting earlier blocks higher."""
    signatures = [
        (block.element.tag, block.element.style, block.element.depth)
        for block in blocks
    ]
    scores: dict[tuple, float] = defaultdict(float)
    for index, block in enumerate(blocks):
        scores[signatures[index]] += _body_text_score(block) / (index + 3)
    return blocks[signatures.index(max(scores, key=scores.get))].element
