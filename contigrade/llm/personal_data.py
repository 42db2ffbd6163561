"""Detect PII in text: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Each text is first searched as is. A chain of transducers then normalises homoglyphs, spelled-out "at" and "dot",
and spelled-out digits, while tracking the source offsets of every output character. The output of each
transducer is searched again, and any matches are mapped back to the original text.
"""

import itertools
import re
import string
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    pandas_udf,
    sha2,
    size,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

PII_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "disguised": pa.bool_(),
        }
    )
)

# Identifier patterns, written to limit backtracking: no run of letters or digits is scanned more than a few times.
EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_ADDRESS_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD_NUMBER_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_NUMBER_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters, dashes and full stops that resemble ASCII characters but are not normalised by NFKC.
HOMOGLYPHS = str.maketrans(
    "аеорсухіјѕԁһӏ" "АВЕКМНОРСТХІЈЅ" "αικνορυ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–—−" "。",
    "aeopcyxijsdhl" "ABEKMHOPCTXIJS" "aikvopu" "ABEZHIKMNOPTYX" "------" ".",
)
DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)

_DIGIT_WORD_PATTERN = f"(?i:{'|'.join(DIGIT_WORDS)})"
_OBFUSCATED_DOT_PATTERN = r" ?[(\[{<] ?(?i:dot|\.) ?[)\]}>] ?| (?i:dot) "
_DOMAIN_LABEL_PATTERN = r"[A-Za-z0-9-]{1,63}"
_OBFUSCATED_AT_PATTERN = (
    r" ?[(\[{<] ?(?i:at|@) ?[)\]}>] ?"
    # A bare "at" is ordinary English, as in "look at example.com", so require a second signal: an obfuscated dot in
    # the domain, an uppercase "AT", or a local part that ends in a digit but isn't purely numeric.
    rf"| (?i:at) (?=(?:{_DOMAIN_LABEL_PATTERN}\.){{0,8}}(?:{_DOMAIN_LABEL_PATTERN}(?:{_OBFUSCATED_DOT_PATTERN})){{1,8}}(?!{_DIGIT_WORD_PATTERN}\b)[A-Za-z]{{2}})"
    rf"| (?:AT|@|(?P<after_digit>(?<=[0-9] )at)) (?=(?:{_DOMAIN_LABEL_PATTERN}\.){{1,8}}[a-z]{{2}})"
)


def _normalise_character(match: re.Match) -> str:
    """Return a character's ASCII equivalent, or the character itself if it has none. Drop invisible characters."""
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    normalised = unicodedata.normalize("NFKC", character).translate(HOMOGLYPHS)
    return normalised if normalised.isascii() else character


def _restore_at_sign(match: re.Match) -> str:
    local_part = match.string[max(match.start() - 64, 0) : match.start()].rsplit(
        maxsplit=1
    )[-1:]
    return (
        match[0]
        if match["after_digit"] and not re.search("[A-Za-z]", local_part[0])
        else "@"
    )


# Each transducer is a (pattern, rewrite function) pair that leaves unmatched text unchanged. They run in this order.
TRANSDUCERS = (
    (re.compile(r"[^\x00-\x7F\xC0-\xFF]"), _normalise_character),
    (
        re.compile(rf"(?=[ (\[{{<])(?:{_OBFUSCATED_AT_PATTERN})", re.ASCII),
        _restore_at_sign,
    ),
    (
        re.compile(rf"(?=[ (\[{{<])(?:{_OBFUSCATED_DOT_PATTERN})", re.ASCII),
        lambda match: ".",
    ),
    (
        re.compile(
            rf"\b({_DIGIT_WORD_PATTERN})\b(?:[ -](?={_DIGIT_WORD_PATTERN}\b))?",
            re.ASCII,
        ),
        lambda match: str(DIGIT_WORDS.index(match[1].lower())),
    ),
    (re.compile(r"[pP](?<!\w.)(?i:lus) ?(?=[0-9])", re.ASCII), lambda match: "+"),
)


def deobfuscate(text: str) -> Iterator[tuple[str, np.ndarray]]:
    """Apply the transducers, yielding each changed output with its characters' start and end offsets in ``text``."""
    offsets = np.arange(len(text), dtype=np.int32)[:, None] + np.array([0, 1], np.int32)
    for pattern, rewrite in TRANSDUCERS:
        parts, part_offsets, cursor = [], [], 0
        for match in pattern.finditer(text):
            replacement = rewrite(match)
            if replacement != match[0]:
                start, end = match.span()
                replacement_offsets = np.tile(
                    (offsets[start, 0], offsets[end - 1, 1]), (len(replacement), 1)
                )
                parts += [text[cursor:start], replacement]
                part_offsets += [offsets[cursor:start], replacement_offsets]
                cursor = end
        if parts:
            text = "".join([*parts, text[cursor:]])
            offsets = np.concatenate([*part_offsets, offsets[cursor:]])
            yield text, offsets


def _is_ip_address(candidate: str) -> bool:
    octets = [octet.lstrip("0") for octet in candidate.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(candidate: str) -> bool:
    digits = [
        int(character) for character in reversed(candidate) if character.isdigit()
    ]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The pattern and validator for each kind of numeric identifier.
NUMERIC_DETECTORS = {
    "ip": (IP_ADDRESS_PATTERN, _is_ip_address),
    "card": (CARD_NUMBER_PATTERN, _is_card_number),
    "phone": (
        PHONE_NUMBER_PATTERN,
        lambda candidate: 9 <= sum(map(str.isdigit, candidate)) <= 15,
    ),
}


def _iter_trimmed_spans(
    text: str, start: int, end: int, was_word: Sequence[bool]
) -> Iterator[tuple[int, int]]:
    """Yield the full span, then variants with up to two spelled-out digits trimmed from either end.

    Such digits may belong to the surrounding sentence, as in "... one day".
    """
    starts, ends = [start], [end]
    while (
        len(was_word)
        and len(starts) <= 2
        and starts[-1] + 2 < end
        and was_word[starts[-1]]
    ):
        starts.append(starts[-1] + 1 + (text[starts[-1] + 1] == " "))
    while (
        len(was_word)
        and len(ends) <= 2
        and start < ends[-1] - 2
        and was_word[ends[-1] - 1]
    ):
        ends.append(ends[-1] - 1 - (text[ends[-1] - 2] == " "))
    return itertools.product(starts, ends)


def _find_identifiers(
    text: str, was_word: Sequence[bool] = ()
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(kind, start, end)`` for the leftmost non-overlapping matches of each kind that pass validation.

    ``was_word`` flags characters that replaced a whole word, which may belong to the sentence around a number.
    """
    cursor = 0
    for match in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : match.start()].rstrip(EMAIL_LOCAL_PART_CHARS)
        )
        if start < match.start():
            yield "email", start, match.end()
            cursor = match.end()
        else:
            cursor = match.start()

    if not any(digit in text for digit in string.digits):
        return
    for kind, (pattern, is_valid) in NUMERIC_DETECTORS.items():
        for match in pattern.finditer(text):
            for start, end in _iter_trimmed_spans(text, *match.span(), was_word):
                if pattern.fullmatch(text[start:end]) and is_valid(text[start:end]):
                    yield kind, start, end
                    break


def find_pii_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Return ``(kind, start, end, disguised)`` for each identifier, sorted by start offset and then by kind."""
    plain_spans = set(_find_identifiers(text))
    deobfuscated_spans = {
        (
            kind,
            int(offsets[start, 0]),
            int(offsets[end - 1, 1] - (text[offsets[end - 1, 1] - 1] in " -")),
        )
        for normalised, offsets in deobfuscate(text)
        for kind, start, end in _find_identifiers(
            normalised, was_word=offsets[:, 1] - offsets[:, 0] >= len("one")
        )
    }
    # An early transducer may reveal only part of an identifier, so drop spans contained in another of the same kind.
    maximal_spans = set()
    max_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    for kind, start, end in sorted(
        plain_spans | deobfuscated_spans, key=lambda span: (span[1], -span[2])
    ):
        if end > max_end_by_kind[kind]:
            maximal_spans.add((kind, start, end))
            max_end_by_kind[kind] = end
    spans = sorted(
        plain_spans | maximal_spans,
        key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]),
    )
    return [(*span, span not in plain_spans) for span in spans]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Detect PII in each row's full ``text``, without a shuffle. Returns ``doc_id``, ``spans`` and ``masked_text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and is flagged ``disguised`` if it was
    only found after deobfuscation. Such spans are added to the plain ones and may overlap them. In ``masked_text``,
    each run of overlapping spans is replaced by a placeholder for the first span's kind, such as ``<EMAIL>``.

    Null text is treated as empty and has no spans. Invalid UTF-8 is replaced with U+FFFD. Each input row produces one
    output row, even with a null or duplicate ID, and empty input returns no rows. Other columns are ignored. A very
    long text takes linear time and about 30 bytes of memory per character.
    """

    @arrow_udf(from_arrow_type(SPANS_TYPE))
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array([find_pii_spans(text.as_py()) for text in texts], SPANS_TYPE)

    @pandas_udf("string")
    def mask_spans_udf(texts: pd.Series, span_lists: pd.Series) -> pd.Series:
        def mask_spans(text: str, spans: list[dict]) -> str:
            parts, cursor = [], 0
            for span in spans:
                if span["start"] >= cursor:
                    parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
                cursor = max(cursor, span["end"])
            return "".join([*parts, text[cursor:]])

        return pd.Series(map(mask_spans, texts, span_lists), dtype=object)

    return (
        documents.select(
            "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
        )
        .withColumn("spans", find_spans_udf("text"))
        .select("doc_id", "spans", mask_spans_udf("text", "spans").alias("masked_text"))
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each row of ``documents`` as ``kind:start:end`` spans.

    The per-kind counts and ``base_sha256`` cover only unobfuscated spans, and ``n_disguised`` counts the rest.
    """
    detections = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])
    plain_listing, full_listing = (
        array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )
        for spans in (plain_spans, col("spans"))
    )
    counts = {
        kind: size(plain_spans) - size(array_remove(plain_spans["kind"], kind))
        for kind in PII_KINDS
    }
    return detections.select(
        "doc_id",
        *[count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()],
        sha2(plain_listing, 256).alias("base_sha256"),
        full_listing.alias("spans"),
        (size("spans") - size(plain_spans)).cast("long").alias("n_disguised"),
    )
