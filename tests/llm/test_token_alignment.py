"""Tests for aligning two tokenizers, against a brute-force reference built on each library's full-text encodings."""

import hashlib
import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from contigrade.functions import skew
from contigrade.llm import token_alignment
from contigrade.llm.token_alignment import (
    TokenAligner,
    TokenizerPair,
    tokenizer_alignments,
)
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, prose, make_dataframe

A_FILE, B_FILE = (
    f"{os.environ['TOKENIZER_DIR']}/{name}"
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
)
ROWS = EDGE_CASE_ROWS + [(100 + seed, prose(seed % 15, 60), "a") for seed in range(20)]


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(A_FILE)
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=B_FILE)


def tokenize_with_offsets(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Return (id, start byte, end byte) per token for tokenizers A and B, or empty lists if either fails to round-trip."""
    a_tokenizer, b_tokenizer = libraries()
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes([int(b_tokenizer.id_to_piece(b_id)[1:-1], 16)])
            if b_tokenizer.is_byte(b_id)
            else b_tokenizer.id_to_piece(b_id).replace("▁", " ").encode()
        )
        for b_id in b_ids
    ]
    if (
        b"".join(b_bytes) != f" {text}".encode()
        or a_tokenizer.decode(a_encoding.ids) != f" {text}"
    ):
        return [[], []]
    return [
        [
            (token_id, *span)
            for token_id, span in zip(
                ids, pairwise(accumulate(map(len, pieces), initial=0))
            )
        ]
        for ids, pieces in ((a_encoding.ids, a_encoding.tokens), (b_ids, b_bytes))
    ]


def reference_alignment(
    a_tokens: list[tuple], b_tokens: list[tuple]
) -> tuple[list[tuple[int, int]], list[str]]:
    a_by_byte, b_by_byte = (
        [token for token in side for _ in range(*token[1:])]
        for side in (a_tokens, b_tokens)
    )
    links = [
        (a_token[0], b_token[0]) for a_token, b_token in set(zip(a_by_byte, b_by_byte))
    ]
    shared_boundaries = sorted(
        {end for _, _, end in a_tokens} & {end for _, _, end in b_tokens}
    )
    groups = [
        "|".join(
            ",".join(str(token[0]) for token in dict.fromkeys(side[start:end]))
            for side in (a_by_byte, b_by_byte)
        )
        for start, end in pairwise([0, *shared_boundaries])
    ]
    return links, groups


@cache
def brute_force() -> tuple[list[tuple], Counter]:
    tokens = [tokenize_with_offsets(text) for _, text, _ in ROWS]
    alignments = [
        reference_alignment(a_tokens, b_tokens) for a_tokens, b_tokens in tokens
    ]
    link_counts = Counter(link for links, _ in alignments for link in links)
    max_count_by_b_id = Counter()
    for (_, b_id), count in link_counts.items():
        max_count_by_b_id[b_id] = max(max_count_by_b_id[b_id], count)
    rows = []
    for (doc_id, _, _), (a_tokens, b_tokens), (links, groups) in zip(
        ROWS, tokens, alignments
    ):
        n_best = sum(link_counts[link] == max_count_by_b_id[link[1]] for link in links)
        count_sum = sum(map(link_counts.get, links))
        rows.append(
            (
                doc_id,
                len(a_tokens),
                len(b_tokens),
                len(groups),
                len(links),
                n_best,
                count_sum,
                ";".join(groups),
            )
        )
    return sort_rows(rows), link_counts


def test_alignments_and_link_counts_match_brute_force(spark):
    aligner = TokenAligner(
        make_dataframe(spark, ROWS).repartition(3), TokenizerPair(A_FILE, B_FILE)
    )
    expected_rows, expected_counts = brute_force()
    assert sort_rows(aligner.alignments().collect()) == expected_rows
    assert {
        (row.a_id, row.b_id): row.links for row in aligner.link_counts.collect()
    } == expected_counts
    assert {row[0] for row in expected_rows if not row[1]} == {0, 1, 7}


def test_alignments_are_unchanged_when_rare_pairs_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", 20)
    monkeypatch.setattr(token_alignment, "GATHERED_PAIRS", 50)
    monkeypatch.setattr(token_alignment, "ALIGNED_BYTES", 300)
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", -1)
    aligner = TokenAligner(
        make_dataframe(spark, ROWS).repartition(2), TokenizerPair(A_FILE, B_FILE)
    )
    assert sort_rows(aligner.alignments().collect()) == brute_force()[0]


@pytest.mark.parametrize("by_word", [True, False])
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, by_word):
    monkeypatch.setattr(token_alignment, "KNOWN_WORDS", 40)
    rng = random.Random(1)
    tokenizers = TokenizerPair(A_FILE, B_FILE)
    tokenizers.by_word = by_word
    fragments = [
        *"      \n\t\xa0\x85 　᠎\x1c\x7fàé漢🙂.,'1",
        "'s",
        "the",
        "<s>",
        "<|endoftext|>",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) + "▁" * (n % 50 == 0)
        for n in range(3000)
    ]
    batch = pa.record_batch({"text": pa.array(texts).cast(pa.binary())})

    encoded = pa.concat_batches(
        list(
            tokenizers.encode(
                batch[start : start + 700] for start in range(0, 3000, 700)
            )
        )
    )

    actual_ids = (
        tokenizers.a.unpack(encoded["a_ids"]).to_pylist(),
        tokenizers.b.unpack(encoded["b_ids"]).to_pylist(),
    )
    assert list(zip(*actual_ids)) == [
        tuple([token[0] for token in side] for side in tokenize_with_offsets(text))
        for text in texts
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "unbelievably", "a")]])
def test_job_outputs_sha256_of_alignment_groups(spark, tmp_path, rows):
    make_dataframe(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    groups = ";".join(reference_alignment(*tokenize_with_offsets("unbelievably"))[1])
    expected = {1: "", 2: hashlib.sha256(groups.encode()).hexdigest()} if rows else {}
    assert {
        row.doc_id: row.groups_sha256
        for row in tokenizer_alignments(spark, str(tmp_path)).collect()
    } == expected
