"""Tests for closed syncmers against a brute-force reference that uses Spark only to hash each substring."""

import random
import re
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lit, substring, xxhash64

from contigrade.llm.syncmers import (
    ClosedSyncmers,
    compare_revisions,
    fingerprint_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    prose,
    make_dataframe,
    split_words,
)

OF_WORDS = ClosedSyncmers()
OF_CHARACTERS = ClosedSyncmers(24, 7, single=r"\S")


def brute_force_anchors(
    spark, texts: set[str], syncmers=OF_WORDS
) -> dict[str, list[tuple[int, int]]]:
    """Map each text to the (hash, offset) pairs of its anchors."""

    def get_ngrams(text: str, length: int) -> list[str]:
        symbols = split_words(re.sub(syncmers.single, r" \g<0> ", text, flags=re.ASCII))
        return [
            " ".join(symbols[start : start + length])
            for start in range(max(len(symbols) - length + 1, length > k))
        ]

    k, s = syncmers.k, syncmers.s
    ngrams = [
        *{
            ngram
            for text in texts
            for length in (k, s, 10**9)
            for ngram in get_ngrams(text, length)
        }
    ]
    hashed = (
        spark.createDataFrame(pa.table({"piece": ngrams}))
        .select("piece", xxhash64("piece"))
        .toArrow()
    )
    hash_by_ngram = dict(zip(hashed[0].to_pylist(), hashed[1].to_pylist()))
    anchors = {}
    for text in texts:
        smer_hashes = [hash_by_ngram[smer] for smer in get_ngrams(text, s)]
        anchors[text] = [
            (hash_by_ngram[kmer] % 2**32, start)
            for start, kmer in enumerate(get_ngrams(text, k))
            if min(smer_hashes[start : start + k - s + 1])
            in (smer_hashes[start], smer_hashes[start + k - s])
        ] or [(hash_by_ngram[get_ngrams(text, 10**9)[0]] % 2**32, 0)]
    return anchors


def brute_force_similarity(*anchor_lists: list[tuple[int, int]]) -> float:
    def count_covered(starts) -> int:
        return len({start + offset for start in starts for offset in range(OF_WORDS.k)})

    starts_by_hash = defaultdict(lambda: ([], []))
    for side, anchors in enumerate(anchor_lists):
        for kmer_hash, start in anchors:
            starts_by_hash[kmer_hash][side].append(start)
    matches = [
        pair
        for left_starts, right_starts in starts_by_hash.values()
        for pair in zip(left_starts, right_starts)
    ]
    return sum(map(count_covered, zip(*matches))) / sum(
        count_covered(start for _, start in anchors) for anchors in anchor_lists
    )


def parse_fingerprint(fingerprint: str) -> list[tuple[int, int]]:
    return [divmod(int(hex_anchor, 16), 2**32) for hex_anchor in fingerprint.split()]


@pytest.mark.parametrize("syncmers", [OF_WORDS, OF_CHARACTERS])
def test_anchors_match_brute_force(spark, syncmers):
    rows = EDGE_CASE_ROWS + [
        (100 + size, prose(size, 40)[:size], "a") for size in range(15, 130)
    ]
    expected = brute_force_anchors(spark, {text or "" for _, text, _ in rows}, syncmers)

    fingerprints_df = fingerprint_documents(
        make_dataframe(spark, rows).withColumn("anchors", lit("mine")), syncmers
    )
    actual = fingerprints_df.withColumn(
        "read_back", syncmers.from_text(col("fingerprint"))
    ).collect()

    assert sort_rows(row.document[:3] for row in actual) == sort_rows(rows)
    for row in actual:
        assert (
            parse_fingerprint(row.fingerprint) == expected[row.document.text or ""]
            and row.read_back == row.anchors
        )
        starts = [start for _, start in parse_fingerprint(row.fingerprint)]
        assert all(
            next_start - start <= syncmers.k - syncmers.s
            for start, next_start in zip(starts, starts[1:])
        )


def test_locates_shared_passage_regardless_of_surrounding_text(spark):
    rng = random.Random(4)
    cases = []
    k = OF_CHARACTERS.k
    s = OF_CHARACTERS.s
    for size in [0, *[2 * k - s - 1] * 60, *range(50, 900, 50)]:
        passage = "".join(rng.choices("ACGT", k=size))
        prefix, other_prefix = (
            "".join(rng.choices(alphabet, k=rng.randrange(99)))
            for alphabet in ("XYZ", "123")
        )
        cases.append(
            (
                prefix + passage + prefix,
                other_prefix + passage + "4",
                len(prefix),
                len(other_prefix),
                size,
            )
        )
    cases_df = spark.createDataFrame(
        cases, "text string, other string, start int, other_start int, size int"
    )
    anchors_df = cases_df.withColumns(
        {name: OF_CHARACTERS.anchors(col(name)) for name in ("text", "other")}
    )

    for row in anchors_df.withColumn(
        "found", OF_CHARACTERS.shared_passages(col("text"), col("other"))
    ).collect():
        assert len(row.found) == (row.size > 0)
        for start, other_start, length in row.found:
            assert 0 <= start - row.start == other_start - row.other_start < k - s
            assert 0 <= row.start + row.size - start - length < k - s


@pytest.mark.parametrize("size", [0, 20])
def test_compares_each_document_with_its_revision_and_next_in_source(spark, size):
    rows = (
        [(100 + num_words, prose(7, num_words), "c") for num_words in (30, 60, 60, 90)]
        + EDGE_CASE_ROWS
    )[:size]
    documents_df = make_dataframe(spark, rows).withColumns(
        {"revised": substring("text", 40, 300), "near_next": lit("mine")}
    )
    anchors = brute_force_anchors(
        spark,
        {
            "",
            *(
                version
                for _, text, _ in rows
                if text
                for version in (text, text[39:339])
            ),
        },
    )

    expected = []
    for source in {source for *_, source in rows}:
        sorted_rows = sorted(
            (row for row in rows if row[2] == source),
            key=lambda row: (row[0] is not None, row[0]),
        )
        texts = [text or "" for _, text, _ in sorted_rows]
        for row, text, next_text in zip(sorted_rows, texts, [*texts[1:], None]):
            original = anchors[text]
            revised = anchors[text[39:339]]
            next_similarity = (
                0.0
                if next_text is None
                else brute_force_similarity(original, anchors[next_text])
            )
            expected.append(
                (
                    row[0],
                    original,
                    revised,
                    brute_force_similarity(original, revised),
                    next_similarity,
                    "extra",
                )
            )

    result_df = compare_revisions(
        documents_df, Window.partitionBy("source").orderBy("doc_id")
    )

    actual = [
        (
            row.doc_id,
            parse_fingerprint(row.fingerprint),
            parse_fingerprint(row.revised_fingerprint),
            row.near_revised,
            row.near_next,
            row.row,
        )
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "ArrowEval"))
