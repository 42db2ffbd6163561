"""Column expressions for format-independent text parsing and DNA sequences."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    translate,
    url_decode,
    when,
)

WHITESPACE_CHARS = " \t\r\n"
NUMBER_PATTERN = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing spaces, TABs, CRs and LFs.

    Spark's ``rtrim`` scans the whole string, so it is only applied to values with trailing whitespace.
    """
    needs_rtrim = reduce(or_, [text.endswith(char) for char in WHITESPACE_CHARS])
    return ltrim(
        when(needs_rtrim, rtrim(text, lit(WHITESPACE_CHARS))).otherwise(text),
        lit(WHITESPACE_CHARS),
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. Return null otherwise, even for castable values like ``nan`` or ``1d``."""
    value = regexp_extract(
        text, rf"\A[ \t\r\n]*({NUMBER_PATTERN})[ \t\r\n]*\z", 1
    ).try_cast("double")
    return when(F.abs(value) < float("inf"), value)


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes once as UTF-8, leaving ``+`` and any other ``%`` unchanged."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))


def count_letters(text: Column, letters: str) -> Column:
    """Count occurrences of the given ASCII letters.

    Literal replacements are about twice as fast as ``translate`` or a regular expression.
    """
    remaining = reduce(lambda acc, letter: replace(acc, lit(letter)), letters, text)
    return octet_length(text) - octet_length(remaining)


def reverse_complement(bases: Column) -> Column:
    """Return the reverse complement of uppercase bases. Ambiguity codes are not complemented."""
    return reverse(translate(bases, "ACGT", "TGCA"))
