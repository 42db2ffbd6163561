"""SentencePiece encoding and decoding, with byte offsets that map each piece back to the original text.

A model first normalises the text: its character map replaces ligatures, full-width letters and the like, and spaces
are added, removed and escaped. This module reimplements that step to track the source offset of each normalised byte.
The library then only segments the normalised text, and the piece boundaries are mapped back through the alignment.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
    pandas_udf,
    sha2,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor

from contigrade.llm.batches import iter_rows, to_batches

# Protobuf field numbers in a model file, for the model, piece, trainer spec and normaliser spec messages.
PIECES, TRAINER, NORMALISER = 1, 2, 3
PIECE_TYPE, USER_DEFINED = 3, 4
WHITESPACE_AS_SUFFIX_FIELD = 24
CHARACTER_MAP, ADD_DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 2, 3, 4, 5

SPACE = ord(" ")
ESCAPED_SPACE = "\N{LOWER ONE EIGHTH BLOCK}".encode()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field numbers and values of a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte = message[position]
            value, shift, position = (
                value | (byte & 0x7F) << shift,
                shift + 7,
                position + 1,
            )
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[position : position + size]
            position += size


class AligningNormaliser:
    """Applies a model's text normalisation while tracking the source offset of each output byte."""

    def __init__(self, model_proto: bytes):
        fields = list(_iter_protobuf_fields(model_proto))
        trainer_spec, normaliser_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (TRAINER, NORMALISER)
        )
        self.add_dummy_prefix = normaliser_spec.get(ADD_DUMMY_PREFIX, True)
        self.remove_extra_spaces = normaliser_spec.get(REMOVE_EXTRA_SPACES, True)
        self.space = ESCAPED_SPACE if normaliser_spec.get(ESCAPE_SPACES, True) else b" "

        # Precompiled character map layout: trie size, double-array trie, NUL-terminated replacement strings.
        charmap = normaliser_spec.get(CHARACTER_MAP, b"")
        trie_end = 4 + int.from_bytes(charmap[:4], "little")
        self.units = np.frombuffer(charmap[4:trie_end], "<u4").astype(np.int64)
        self.replacements = charmap[trie_end:]

        if trainer_spec.get(WHITESPACE_AS_SUFFIX_FIELD):
            raise ValueError(
                "Models that put the space at the end of a piece aren't supported."
            )
        piece_types = (
            dict(_iter_protobuf_fields(value)).get(PIECE_TYPE)
            for number, value in fields
            if number == PIECES
        )
        if charmap and USER_DEFINED in piece_types:
            raise ValueError(
                "Models that exempt user-defined symbols from their character map aren't supported."
            )

    def longest_matches(self, source: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Yield ``(start, end, replacement)`` for each non-overlapping, leftmost-longest character map match.

        Trie traversal is vectorised over all start positions and advances one byte per iteration.
        """

        def get_child_bases(nodes: np.ndarray) -> np.ndarray:
            units = self.units[nodes]
            return nodes ^ ((units >> 10) << ((units & 0x200) >> 6))

        ends, leaves = np.zeros((2, len(source)), np.int64)
        starts = np.flatnonzero(source)
        nodes, depth = get_child_bases(np.zeros_like(starts)), 0
        padded = np.append(source, 0)
        while len(starts):
            labels = padded[starts + depth]
            nodes = nodes ^ labels
            has_transition = (labels != 0) & (self.units[nodes] & 0x800000FF == labels)
            starts, nodes, depth = (
                starts[has_transition],
                nodes[has_transition],
                depth + 1,
            )
            has_leaf = self.units[nodes] & 0x100 != 0
            nodes = get_child_bases(nodes)
            match_starts = starts[has_leaf]
            ends[match_starts], leaves[match_starts] = (
                match_starts + depth,
                nodes[has_leaf],
            )

        match_end = 0
        for start in np.flatnonzero(ends):
            if start >= match_end:
                match_end = ends[start]
                offset = self.units[leaves[start]] & 0x7FFFFFFF
                yield start, match_end, self.replacements[
                    offset : self.replacements.index(0, offset)
                ]

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and its source offsets: one per byte, plus the end offset."""
        data = np.frombuffer(text, np.uint8)
        # Map every byte of a UTF-8 character to the offset of its leading byte.
        offsets = np.maximum.accumulate(
            np.arange(len(data), dtype=np.int32) * (data & 0xC0 != 0x80)
        )

        first_deleted = len(text)
        if len(self.units):
            text_parts, offset_parts, prev_end = [], [], 0
            for start, end, replacement in self.longest_matches(data):
                text_parts += [text[prev_end:start], replacement]
                offset_parts += [
                    offsets[prev_end:start],
                    np.full(len(replacement), start, np.int32),
                ]
                prev_end = end
                if not replacement:
                    first_deleted = min(first_deleted, start)
            data = np.frombuffer(b"".join([*text_parts, text[prev_end:]]), np.uint8)
            offsets = np.concatenate([*offset_parts, offsets[prev_end:]])

        # Align the dummy prefix with the end of any stripped leading spaces.
        prefix_offset = 0
        if self.remove_extra_spaces:
            is_space = data == SPACE
            keep_mask = ~(is_space & np.append(True, is_space)[:-1])
            data = data[keep_mask]
            offsets = offsets[keep_mask]
            prefix_offset = min([first_deleted, *offsets[:1]])

        prefix = self.space if self.add_dummy_prefix and text else b""
        normalised = prefix + data.tobytes().replace(b" ", self.space)
        widths = np.where(data == SPACE, len(self.space), 1)
        offsets = np.concatenate(
            [np.full(len(prefix), prefix_offset), offsets.repeat(widths), [len(text)]],
            dtype=np.int32,
        )

        size = len(normalised)
        while self.remove_extra_spaces and normalised.endswith(self.space, 0, size):
            size -= len(self.space)
        return normalised[:size], offsets[: size + 1]


def encode_pieces(
    documents: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Encode each row's full ``text`` without a shuffle, producing the same ids as the sentencepiece library.

    Returns ``doc_id``, ``ids`` and ``piece_bounds``. The token ids, including BOS and EOS, are packed as
    little-endian unsigned 32-bit integers. Piece ``i`` spans bytes ``piece_bounds[i]`` up to
    ``piece_bounds[i + 1]`` of the UTF-8 text. BOS and EOS have empty spans. If a character yields several pieces,
    its span is assigned to the last one. If ``with_decoded`` is set, ``decoded`` holds the text decoded from the ids.

    Null text is treated as empty and encodes to just BOS and EOS. Invalid UTF-8 is replaced with U+FFFD before
    encoding. Each input row produces one output row, including rows with null or duplicate ids; empty input
    produces no rows. Other columns are ignored. A very long text is encoded in full, using about 100 bytes of memory
    per input byte. The model file only needs to exist on the driver.
    """
    model_proto = Path(model_path).read_bytes()
    # Later protobuf fields override earlier ones, so appending this disables the library's own normalisation.
    noop_spec = bytes(
        [
            CHARACTER_MAP << 3 | 2,
            0,
            ADD_DUMMY_PREFIX << 3,
            0,
            REMOVE_EXTRA_SPACES << 3,
            0,
        ]
    )
    normaliser_override = bytes([NORMALISER << 3 | 2, len(noop_spec)]) + noop_spec
    normaliser = AligningNormaliser(model_proto)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model_proto)
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "ids": pa.binary(),
            "piece_bounds": pa.list_(pa.int32()),
            "decoded": pa.string(),
        }
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        segmenter = SentencePieceProcessor(
            model_proto=broadcast_model.value + normaliser_override
        )
        decoder = SentencePieceProcessor(model_proto=broadcast_model.value)
        vocab_ids = list(range(len(segmenter)))
        piece_lengths = np.array(
            [len(piece.encode()) for piece in segmenter.id_to_piece(vocab_ids)]
        )
        piece_lengths[segmenter.is_byte(vocab_ids)] = 1
        piece_lengths[segmenter.is_control(vocab_ids)] = 0

        for doc_id, text in iter_rows(batches):
            normalised, offsets = normaliser.normalise(text)
            id_list = segmenter.encode(normalised, add_bos=True, add_eos=True)
            ids = np.array(id_list, "<u4")
            byte_lengths = piece_lengths[ids]
            unk_positions = np.flatnonzero(ids == segmenter.unk_id())
            if len(unk_positions):
                # UNK can represent any run of characters, so its byte length must come from the piece itself.
                pieces = segmenter.encode_as_pieces(
                    normalised.decode(), add_bos=True, add_eos=True
                )
                byte_lengths[unk_positions] = [
                    len(pieces[index].encode()) for index in unk_positions
                ]
            bounds = offsets[np.append(0, byte_lengths.cumsum())]
            yield doc_id, ids.tobytes(), bounds, (
                decoder.decode(id_list) if with_decoded else None
            )

    text = make_valid_utf8(coalesce("text", lit(""))).cast("binary")
    return documents.select("doc_id", text.alias("text")).mapInArrow(
        lambda batches: to_batches(encode(batches), schema), from_arrow_schema(schema)
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's packed ``ids`` into the ``decoded`` column. Null ids decode to null."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    @pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = SentencePieceProcessor(model_proto=broadcast_model.value)
        for ids in batches:
            yield ids.map(
                lambda packed: decoder.decode(np.frombuffer(packed, "<u4").tolist())
                or "",
                "ignore",
            )

    return encoded.withColumn("decoded", decode("ids"))


def piece_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode all ``documents``, returning token counts and digests of the ids, decoded text and spans.

    The model defaults to ``piece_bpe_32k.model`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model_path = model_path or f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return encode_pieces(documents, model_path, with_decoded=True).select(
        "doc_id",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        xxhash64("piece_bounds").alias("piece_bounds_hash"),
    )
