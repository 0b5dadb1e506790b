"""Tests for PII detection. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_docs_df, generate_text, read_rows
from tillstream.llm import plans
from tillstream.llm.personal_data import PII_KINDS, Thresholds, find_personal_data


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_seeds(text) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_seeds(pii_df) -> list[tuple]:
    return [
        (row.doc_id, [(s.kind, s.start, s.end) for s in row.spans if s.is_seed])
        for row in pii_df.collect()
    ]


def test_seeds_match_reference_regexes_on_edge_cases(spark, odd_docs):
    fragments = [
        "a@b.c",
        "_x",
        "@",
        "+1",
        "+49 (30) ",
        "4111 1111 1111 1111",
        "10.0.0.1",
        ".255",
        ".256",
        "0000",
        "🙂é",
    ]
    fragments += [*" .-()\n", " ", "555", "12345", "7", "99999999999999999999"]
    rng = random.Random(0)
    rows = [
        (100 + i, "".join(rng.choices(fragments, k=rng.randint(1, 14))))
        for i in range(3000)
    ]
    actual = collect_seeds(
        find_personal_data(
            odd_docs.unionByName(make_docs_df(spark, rows), allowMissingColumns=True)
        )
    )
    assert {span[0] for _, spans in actual for span in spans} == set(PII_KINDS)
    assert_same_rows(
        actual,
        [(doc_id, expected_seeds(text)) for doc_id, text in EDGE_CASE_ROWS + rows],
    )


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000,
        "a@" + "b." * 100_000 + "c",
        "+1" + " " * 300_000,
    ]
    rows = list(enumerate([*texts, "x@y.z, " * 20_000]))
    actual = dict(collect_seeds(find_personal_data(make_docs_df(spark, rows))))
    email_spans = [("email", 7 * i, 7 * i + 5) for i in range(20_000)]
    assert actual == {
        0: [],
        1: [],
        2: [],
        3: [("email", 0, 200_003)],
        4: [],
        5: email_spans,
    }


def test_bootstrapping_discovers_identifiers_iteratively(spark, either_join):
    national_numbers = [f"030 555 01{i:02}" for i in range(8)]
    texts = [f"please call +1 (202) 555-01{i:02}" for i in range(40)]
    texts += [
        f"{prefix} {value}"
        for value in national_numbers
        for prefix in ("please call", "hotline")
    ]
    texts += [
        f"{' the '.join(generate_text(30, i).split())} the +1 (303) 555-01{i:02}"
        for i in range(40)
    ]
    texts += [
        "hotline 555-0199",
        "or try 555-0199 today",
        "the 2024001234",
        "invoice 555-0142",
        "please call 12",
    ]
    docs = make_docs_df(spark, list(enumerate(texts)))

    def find_non_seed_matches(thresholds):
        rows = find_personal_data(docs, thresholds).collect()
        return sorted(
            (s.kind, texts[row.doc_id][s.start : s.end])
            for row in rows
            for s in row.spans
            if not s.is_seed
        )

    assert find_non_seed_matches(Thresholds(iterations=1)) == [
        ("phone", value) for value in sorted(2 * national_numbers)
    ]
    assert find_non_seed_matches(Thresholds()) == [
        ("phone", value) for value in sorted(2 * [*national_numbers, "555-0199"])
    ]


def test_detects_email_ip_and_card_format_variants(spark):
    cards = [card for i in range(200) if passes_luhn(card := f"4000 0000 0000 0{i:03}")]
    texts = [
        f"mail u{n}@example.org; host 10.0.0.{n}; card {card}"
        for n, card in enumerate(cards)
    ]
    variants = {
        "email": "ann [at] example [dot] org",
        "ip": "2001:db8::8a2e:370",
        "card": "**** **** **** 1234",
    }
    text = "mail {email}; host {ip}; card {card}".format(**variants)
    result = (
        find_personal_data(make_docs_df(spark, list(enumerate([text, *texts]))))
        .filter("doc_id = 0")
        .first()
    )
    assert {span.kind: text[span.start : span.end] for span in result.spans} == variants


def test_empty_input_returns_no_rows(no_docs):
    assert find_personal_data(no_docs).collect() == []


def test_plan_reports_seed_spans_without_false_positives(spark, corpus_dir):
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        spans = expected_seeds(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
                0,
            )
        )
    assert_same_rows(plans.personal_data_spans(spark, corpus_dir), expected)
