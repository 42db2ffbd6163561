"""Tests for PII detection using reference regexes and obfuscated examples. All addresses and numbers are synthetic."""

import hashlib
import random
import re
import time

import pytest

from contigrade.llm.personal_data import (
    DIGIT_WORDS,
    PII_KINDS,
    find_personal_data,
    personal_data_report,
    find_pii_spans,
)
from tests.helpers import read_table_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_dataframe

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])
            luhn_digits = "".join(
                str(int(digit) * (1 + i % 2))
                for i, digit in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 12 <= len(digits) <= 19
                    and sum(map(int, luhn_digits)) % 10 == 0
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


def test_report_matches_reference_on_sample_documents(spark, given_dir):
    actual = {
        row.doc_id: row for row in personal_data_report(spark, given_dir).collect()
    }
    for document in read_table_rows(given_dir, "documents"):
        spans = reference_spans(document["text"] or "")
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        assert actual.pop(document["doc_id"])[1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
            0,
        )
    assert not actual


def test_unobfuscated_spans_match_reference_regexes():
    rng = random.Random(6)
    fragments = [
        *"@@..  -+()_aé\n",
        "b.c",
        "0",
        "25",
        "256",
        "007",
        "1.2",
        "4111",
        "1111 1111",
        "+1 555",
        " dot ",
        "one",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(16)))
        assert [
            span[:3] for span in find_pii_spans(text) if not span[3]
        ] == reference_spans(text), text


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane dot doe at mail dot example dot org"),
        ("email", "jane(AT)example.org"),
        ("email", "jane AT example.org"),
        ("email", "jane.07 at mail1.example.org"),
        ("email", "jаne@exаmple.оrg"),
        ("email", "ｊａｎｅ＠example．org"),
        ("email", "ja\u200bne@exam\u00adple.ﬁ"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot Seven"),
        ("card", "four one one one 1111-1111 one-one-one-one"),
        ("card", "４１１１ １１１１ １１１１ ١١١١"),
        ("phone", "plus one (202) five five five-zero one four three"),
    ],
)
def test_obfuscated_spans_map_to_original_offsets(kind, disguise):
    prefix = "ﬃ 🙂 two\u200b [dot] Write: "
    spans = find_pii_spans(f"{prefix}{disguise}, soon")
    assert [span for span in spans if span[3]] == [
        (kind, len(prefix), len(prefix) + len(disguise), True)
    ]


def test_detects_random_obfuscations_regardless_of_following_word():
    rng = random.Random(10)
    identifiers = {
        "email": "jane.doe@example.org",
        "ip": "192.0.2.255",
        "card": "4111111111111111",
    }
    identifiers["phone"] = "+120255501431234"
    spelled_symbols = {"@": " [at] ", ".": " (dot) "}
    for _ in range(3000):
        kind, style = rng.choice(PII_KINDS), rng.randrange(3)
        obfuscated = "".join(
            rng.choice(
                [char, chr(ord(char) + 0xFEE0), spelled_symbols.get(char, char)][
                    : 2 + style
                ]
            )
            for char in identifiers[kind]
        )
        if style == 2 and kind != "email":
            words = [
                {".": "dot", "+": "plus"}.get(char) or DIGIT_WORDS[int(char)]
                for char in identifiers[kind]
            ]
            obfuscated = " ".join(words)
        prefix = rng.choice(["", "ﬁ: ", "Two\u200b, "])
        suffix = rng.choice([" today", " one day", " two one", "."])
        spans = find_pii_spans(prefix + obfuscated + suffix)
        expected_span = (
            kind,
            len(prefix),
            len(prefix) + len(obfuscated),
            obfuscated != identifiers[kind],
        )
        assert expected_span in spans, prefix + obfuscated + suffix
        assert all(
            span == expected_span for span in spans if span[0] == kind and span[3]
        ), (prefix + obfuscated + suffix)


@pytest.mark.parametrize(
    "text",
    [
        "look at example.org",
        "Released 2019 at example.org",
        "meet at nine dot five",
        "one or two at the dot. Три 漢字",
        "someone plus 1 guest",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert find_pii_spans(text) == []


def test_long_repetitive_input_takes_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "@a", "1.", " at a", "+1 ", "("):
        find_pii_spans(fragment * (200_000 // len(fragment)))
    assert time.process_time() - start_time < 20


def test_masks_pii_and_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (50, "é jоhn@example.org or 192.0.2.1!")]
    actual = find_personal_data(make_dataframe(spark, rows)).collect()
    assert len(actual) == len(rows)
    expected = {row[0]: row[1] or "" for row in EDGE_CASE_ROWS} | {
        50: "é <EMAIL> or <IP>!"
    }
    assert {row.doc_id: row.masked_text for row in actual} == expected
    assert find_personal_data(make_dataframe(spark, [])).collect() == []
