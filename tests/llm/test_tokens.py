"""Tests for SentencePiece encoding and token shards against the tokenizer libraries' full-text encodings."""

import hashlib
import os
import random
import zlib
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from contigrade.llm import sentence_pieces, token_shards
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    sort_rows,
    prose,
    make_dataframe,
)


@pytest.fixture(scope="module")
def model_path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def jumbles() -> list[str]:
    """Generate short random texts from characters and strings that tokenizers treat specially."""
    rng = random.Random(4)
    fragments = [
        *"ab Z.'1|<\n\t\r\x1c\xa0\u3000▁éﬁ¨½ｶﾞ\u0301\u200b漢🙂",
        "  ",
        " ",
        "'s",
        "'ll",
        "<|endoftext|>",
        "the",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]


def with_character_map(model: bytes) -> bytes:
    """Return the model with SentencePiece's NFKC normalization and extra-space removal, keeping its vocabulary."""
    spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec() + bytes([24, 1, 32, 1, 40, 1])
    return (
        model
        + bytes(
            [26, len(spec) & 127 | 128, len(spec) >> 7 & 127 | 128, len(spec) >> 14]
        )
        + spec
    )


def test_piece_digests_match_reference_on_sample_documents(
    spark, given_dir, model_path
):
    tokenizer = SentencePieceProcessor(model_file=model_path)
    expected = []
    for row in read_table_rows(given_dir, "documents"):
        ids = tokenizer.encode(row["text"] or "", add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), tokenizer.decode(ids).encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    actual = sentence_pieces.piece_digests(spark, given_dir).collect()
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    assert len({row.piece_bounds_hash for row in actual}) > 0.95 * len(
        {row.ids_sha256 for row in actual}
    )


@pytest.mark.parametrize(
    "adapt", [bytes, with_character_map], ids=["as published", "with a character map"]
)
def test_ids_spans_and_decoding_match_sentencepiece(
    spark, model_path, jumbles, tmp_path, adapt
):
    adapted_path = tmp_path / "adapted.model"
    adapted_path.write_bytes(adapt(Path(model_path).read_bytes()))
    tokenizer = SentencePieceProcessor(model_file=str(adapted_path))
    rows = [*EDGE_CASE_ROWS, *enumerate(jumbles, 100)]

    encoded_df = sentence_pieces.encode_pieces(
        make_dataframe(spark, rows), str(adapted_path)
    )
    actual = sentence_pieces.decode_pieces(encoded_df, str(adapted_path)).collect()

    assert len(actual) == len(rows)
    text_by_id = {row[0]: row[1] or "" for row in rows}
    for row in actual:
        text = text_by_id[row.doc_id]
        ids = tokenizer.encode(text, add_bos=True, add_eos=True)
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.decoded) == (
            ids,
            tokenizer.decode(ids),
        )
        spans = list(zip(row.piece_bounds, row.piece_bounds[1:]))
        assert spans[1:-1] == list(
            tokenizer.encode_as_offset_mapping(text.encode())["offsets"]
        ), text


def test_per_word_encoding_matches_full_text_encoding(
    tokenizer_path, jumbles, monkeypatch
):
    monkeypatch.setattr(token_shards, "KNOWN_WORDS", 1000)
    encoder = token_shards.CachingWordEncoder(Path(tokenizer_path).read_text())
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for texts in (
        jumbles[:300],
        jumbles[:300],
        jumbles,
        [text or "" for text in EDGE_CASE_TEXTS],
        ["a"],
    ):
        ids, end_offsets = encoder.encode([text.encode() for text in texts])
        for text, actual_ids in zip(texts, np.split(ids, end_offsets)):
            assert (
                actual_ids.tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            ), text
    assert [array.tolist() for array in encoder.encode([b"", b""])] == [[], [0, 0]]


def test_word_encoder_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        token_shards.CachingWordEncoder(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
        )


@pytest.mark.parametrize("count", [1, 2, 3, 7, 100, 50_000])
def test_hash_is_perfect_and_minimal(count):
    keys = np.arange(count) * 3 - 5
    slots = token_shards.lookup_slots(keys, token_shards.build_perfect_hash(keys))
    assert sorted(slots) == list(range(count))


def test_shard_checksums_match_reference_on_sample_documents(
    spark, given_dir, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    start = 0
    for row in sorted(
        read_table_rows(given_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [0]
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        )
        start += len(ids)
    assert sort_rows(
        token_shards.token_shard_round_trip(spark, given_dir).collect()
    ) == sort_rows(expected)


def test_shards_store_raw_ids_in_key_order_and_lookup_skips_unknown_keys(
    spark, tokenizer_path, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_shards, "CHUNK_BYTES", 500)
    rows = [
        *EDGE_CASE_ROWS,
        (4, "zzz, a later text under one id"),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
    ]
    rows += [(1000 - 7 * n, prose(n, 30)) for n in range(80)]
    token_shards.write_token_shards(
        make_dataframe(spark, rows), str(tmp_path), tokenizer_path, 9, 300, index_keys=5
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    text_by_id = {row[0]: row[1] or "" for row in reversed(rows)}
    del text_by_id[None]
    expected = {
        key: tokenizer.encode(text_by_id[key], add_special_tokens=False).ids + [9]
        for key in sorted(text_by_id)
    }
    shards = sorted(tmp_path.glob("tokens-*.bin"))
    stored_ids = np.frombuffer(
        b"".join(shard.read_bytes() for shard in shards), "<u2"
    ).tolist()
    assert len(shards) > 8 and stored_ids == [
        token for tokens in expected.values() for token in tokens
    ]

    keys_df = make_dataframe(
        spark, [*rows, *[(unknown_id,) for unknown_id in range(2000, 2300)]]
    )
    fetched = token_shards.fetch_tokens(keys_df, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in fetched) == list(expected)
    for row in fetched:
        assert (
            np.frombuffer(row.ids, "<u4").tolist()
            == expected[row.doc_id]
            == stored_ids[row.start : row.start + row.n_tokens]
        )
    with pytest.raises(FileExistsError):
        token_shards.write_token_shards(keys_df, str(tmp_path), tokenizer_path)


def test_empty_table(spark, model_path, tokenizer_path, tmp_path):
    assert (
        sentence_pieces.encode_pieces(make_dataframe(spark, []), model_path).collect()
        == []
    )
    token_shards.write_token_shards(
        make_dataframe(spark, []), str(tmp_path), tokenizer_path
    )
    assert (
        token_shards.fetch_tokens(
            make_dataframe(spark, [(1,)]), str(tmp_path)
        ).collect()
        == []
    )


@pytest.mark.parametrize("count", [1, 200_000])
def test_single_key_lookup_takes_two_small_reads_regardless_of_index_size(count):
    keys = np.arange(count) * 7 - 50
    displacements = token_shards.build_perfect_hash(keys)
    slots = np.zeros(count, token_shards.SLOT_DTYPE)
    slots["offset"][token_shards.lookup_slots(keys, displacements)] = keys
    index = Mock(wraps=pa.BufferReader(displacements.tobytes() + slots.tobytes()))

    assert token_shards.read_slots(index, keys[-1:])["offset"] == keys[-1]
    assert [call.args[0] for call in index.read_at.call_args_list] == [
        4,
        token_shards.SLOT_DTYPE.itemsize,
    ]
    for lookup_keys in (keys, keys[::-5000]):
        assert (
            token_shards.read_slots(index, lookup_keys)["offset"] == lookup_keys
        ).all()


def test_rejects_directory_with_shards_from_interrupted_run(spark, tmp_path):
    (tmp_path / "tokens-000000900000.bin").touch()
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    with pytest.raises(FileExistsError):
        token_shards.write_token_shards(
            make_dataframe(spark, [(1, "a")]), str(tmp_path), tokenizer_path
        )


def test_shards_round_trip_with_normalizing_tokenizer(spark, tmp_path):
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    documents_df = make_dataframe(spark, list(enumerate(EDGE_CASE_TEXTS)))
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    token_shards.write_token_shards(
        documents_df, str(tmp_path), tokenizer_path, end_id=49407
    )

    fetched = sorted(token_shards.fetch_tokens(documents_df, str(tmp_path)).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in fetched] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [49407]
        for text in EDGE_CASE_TEXTS
    ]


def test_rejects_out_of_range_end_id(spark, tokenizer_path, tmp_path):
    with pytest.raises(ValueError, match="end id"):
        token_shards.write_token_shards(
            make_dataframe(spark, [(1, "a")]),
            str(tmp_path),
            tokenizer_path,
            end_id=2**16,
        )
