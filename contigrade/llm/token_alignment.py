"""Token alignment between two tokenizers, for cross-vocabulary distillation or tokenizer transplantation.

A byte-level BPE (A) and a SentencePiece model (B) split the same bytes at different offsets. Each token boundary
they share ends a *group*. Each pair of an A and a B token whose byte spans overlap is a *link*, and the corpus-wide
link count between two ids determines which A token best matches a B token.

Tasks are vectorized over Arrow batches and never loop over tokens. Id lists are flattened alongside their parent
indices, a segmented cumulative sum of byte lengths gives each token's end offset, and an Acero hash join on
(document, end) finds the shared boundaries. ``Table.group_by`` pre-aggregates link counts within each task, and Spark
sums the partial counts.
"""

import json
import os
import pickle
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    shiftleft,
    shiftright,
    when,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from contigrade.functions.skew import salted_lookup
from contigrade.llm.batches import BATCH_BYTES, split_batches_by_size
from contigrade.scratch import checkpoint_as_parquet

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
# Per-worker word cache limits: the maximum number of entries and the exclusive maximum word length in bytes.
KNOWN_WORDS = 200_000
MAX_CACHED_WORD_BYTES = 64
# Bytes of packed ids aligned per batch, sized so that the join's hash table fits in the CPU cache.
ALIGNED_BYTES = 128 * 1024
# Number of id pairs a task buffers before flushing their partial counts to Spark.
GATHERED_PAIRS = 2_000_000
# Number of most frequent id pairs to broadcast, at 17 bytes each. The remaining pairs are looked up with a join.
FREQUENT_PAIRS = 2_000_000

ALIGNMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths))


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` over each segment defined by consecutive ``offsets``."""
    return np.diff(_lengths_to_offsets(values)[offsets])


def _concat_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values`` into one byte array and return it with their offsets."""
    buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(values)], values), b"")[
        0
    ].as_buffer()
    return np.frombuffer(buffer, np.uint8), _lengths_to_offsets(
        pc.binary_length(values).to_numpy()
    )


def _byte_level_alphabet() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(non_printable)
    }


class Vocabulary:
    """Maps one tokenizer's ids to their bytes, and packs id lists into little-endian binary values."""

    def __init__(self, token_bytes: list[bytes]):
        self.token_bytes = pa.array(token_bytes, pa.binary())
        self.lengths = pc.binary_length(self.token_bytes).cast(pa.int64())
        self.id_type = pa.uint16() if len(token_bytes) <= 2**16 else pa.uint32()

    def spell(self, ids: pa.ListArray) -> pa.BinaryArray:
        return pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self.token_bytes.take(ids.values)),
            b"",
        )

    def pack(self, ids: pa.ListArray) -> pa.BinaryArray:
        offsets = ids.offsets.to_numpy() * np.int32(self.id_type.byte_width)
        return pa.Array.from_buffers(
            pa.binary(),
            len(ids),
            [None, pa.py_buffer(offsets), ids.values.buffers()[1]],
        )

    def unpack(self, packed: pa.BinaryArray) -> pa.ListArray:
        data, offsets = _concat_bytes(packed)
        return pa.ListArray.from_arrays(
            offsets // self.id_type.byte_width,
            data.view(self.id_type.to_pandas_dtype()),
        )


class TokenizerPair:
    """A byte-level BPE, loaded from a ``tokenizers`` file, and a SentencePiece model that adds a leading space.

    Both files are read at construction time, so executors don't need access to them.
    """

    def __init__(self, byte_bpe_path: str, sentencepiece_path: str):
        self.a_json = Path(byte_bpe_path).read_text("utf-8")
        self.b_proto = Path(sentencepiece_path).read_bytes()
        a = Tokenizer.from_str(self.a_json)
        b = self._load_pieces()
        alphabet = _byte_level_alphabet()

        a_tokens = [
            a.id_to_token(token_id) or "" for token_id in range(a.get_vocab_size())
        ]
        self.a = Vocabulary(
            [bytes(alphabet.get(char, 0) for char in token) for token in a_tokens]
        )
        pieces = [
            b.id_to_piece(token_id).replace(SPACE_MARKER, " ")
            for token_id in range(len(b))
        ]
        self.b = Vocabulary(
            [
                bytes.fromhex(piece[3:5]) if b.is_byte(token_id) else piece.encode()
                for token_id, piece in enumerate(pieces)
            ]
        )

        # Word-by-word encoding is safe only if neither tokenizer can merge a word with the following space.
        config = json.loads(self.a_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self.by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not config.get("normalizer")
            and all(token["special"] for token in config.get("added_tokens", ()))
            and not any(" " in piece.lstrip(" ") for piece in pieces)
        )
        self.known_words: pa.RecordBatch | None = None

    def _load_pieces(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.b_proto)

    @cached_property
    def _libraries(self) -> tuple[Tokenizer, SentencePieceProcessor]:
        a = Tokenizer.from_str(self.a_json)
        a.encode_special_tokens = True
        a.no_truncation()
        a.no_padding()
        return a, self._load_pieces()

    def _may_cut(self, data: np.ndarray, space_offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces that are safe to split before, which excludes any that follow whitespace."""
        prev1, prev2, prev3 = (
            data.take(space_offsets - lag, mode="clip") for lag in (1, 2, 3)
        )
        # Non-ASCII whitespace and the space marker have the UTF-8 lead byte C2, E1, E2 or E3.
        maybe_whitespace = (
            (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
        )
        return ~maybe_whitespace & self.by_word

    def words(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Prepend a space to each text and split it into space-prefixed words."""
        prefixed = pc.binary_join_element_wise(b" ", texts, b"")
        data, text_offsets = _concat_bytes(prefixed)
        space_offsets = np.flatnonzero(data == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets] = self._may_cut(data, space_offsets)
        # Don't split off a trailing space: B would see it as an empty text.
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        return pa.ListArray.from_arrays(np.searchsorted(offsets, text_offsets), words)

    def encode_words(
        self, words: pa.BinaryArray, joined_words: int = 128
    ) -> pa.RecordBatch:
        """Encode each ``word`` as ``a_ids`` and ``b_ids``. If either fails to round-trip, it is ``lossy`` and gets no ids.

        To reduce tokenizer calls, adjacent words are concatenated into runs wherever their boundary is a safe split point.
        """
        (a, b), (data, offsets) = self._libraries, _concat_bytes(words)
        needs_own_run = (np.diff(offsets) == 1) | pc.match_substring(
            words, SPACE_MARKER
        ).to_numpy(zero_copy_only=False)
        is_run_start = (
            ~self._may_cut(data, offsets[:-1])
            | needs_own_run
            | np.roll(needs_own_run, 1)
        )
        is_run_start[::joined_words] = True
        run_offsets = np.append(np.flatnonzero(is_run_start), len(words))
        runs = pc.binary_join(pa.ListArray.from_arrays(run_offsets, words), b"")

        texts = runs.cast(pa.string()).to_pylist()
        a_encodings = (
            a.encode_batch_fast([text], add_special_tokens=False)[0] for text in texts
        )
        a_ids = pa.array(
            [encoding.ids for encoding in a_encodings], pa.list_(self.a.id_type)
        )
        b_ids = pa.array(
            b.encode([text[1:] for text in texts], num_threads=1),
            pa.list_(self.b.id_type),
        )
        is_lossless = pc.and_(
            pc.equal(self.a.spell(a_ids), runs), pc.equal(self.b.spell(b_ids), runs)
        )
        is_lossy = ~np.repeat(
            is_lossless.to_numpy(zero_copy_only=False), np.diff(run_offsets)
        )
        if not is_run_start[is_lossy].all():
            return self.encode_words(words, joined_words=1)

        # Split the ids back into words by matching token end offsets to word end offsets.
        encoded = {"word": words, "lossy": is_lossy}
        word_ends = _lengths_to_offsets(np.diff(offsets) * ~is_lossy)
        for name, vocabulary, run_ids in (
            ("a_ids", self.a, a_ids),
            ("b_ids", self.b, b_ids),
        ):
            ids = run_ids.filter(is_lossless).flatten()
            token_ends = vocabulary.lengths.take(ids).to_numpy().cumsum()
            encoded[name] = pa.ListArray.from_arrays(
                np.searchsorted(token_ends, word_ends, side="right"), ids
            )
        return pa.record_batch(encoded)

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each row's ``text`` with its packed ``a_ids`` and ``b_ids``. Only uncached words are tokenized."""
        for batch in batches:
            words = self.words(batch["text"])
            cache = self.known_words or self.encode_words(pa.array([b" "]))
            # Dictionary encoding orders words by first occurrence, so cached words keep their indices.
            dict_encoded = pa.concat_arrays(
                [cache["word"], words.values]
            ).dictionary_encode()
            indices = dict_encoded.indices.to_numpy()[len(cache) :]
            entries = pa.concat_batches(
                [cache, self.encode_words(dict_encoded.dictionary[len(cache) :])]
            )
            is_cacheable = pc.less(
                pc.binary_length(entries["word"]), MAX_CACHED_WORD_BYTES
            )
            self.known_words = entries.filter(is_cacheable)[:KNOWN_WORDS]

            word_counts = pc.list_value_length(words).to_numpy()
            is_lossless = (
                _sum_segments(
                    entries["lossy"].to_numpy(zero_copy_only=False)[indices],
                    words.offsets.to_numpy(),
                )
                == 0
            )
            indices = indices[np.repeat(is_lossless, word_counts)]
            text_offsets = _lengths_to_offsets(word_counts * is_lossless)
            encoded = batch.drop_columns("text")
            for name, vocabulary in (("a_ids", self.a), ("b_ids", self.b)):
                word_ids = entries[name].take(indices)
                text_ids = pa.ListArray.from_arrays(
                    word_ids.offsets.take(text_offsets), word_ids.values
                )
                encoded = encoded.append_column(name, vocabulary.pack(text_ids))
            yield encoded


class _PickleByValue:
    """Unpickles to the wrapped object even where its class isn't importable, which a plain broadcast doesn't support."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


class Tokens:
    """One tokenizer's tokens for a batch of documents, flattened and indexed across the whole batch."""

    def __init__(self, packed_ids: pa.BinaryArray, vocabulary: Vocabulary):
        self.lists = vocabulary.unpack(packed_ids)
        self.ids, self.documents = pc.list_flatten(self.lists), pc.list_parent_indices(
            self.lists
        )
        # Each token's end offset in the concatenated bytes of all documents.
        self.batch_ends = pc.cumulative_sum(
            vocabulary.lengths.take(self.ids)
        ).to_numpy()

    def by_document_end(self, index_col: str) -> pa.Table:
        """Return each token's index with its join key: document index * 2**32 + end offset within the document."""
        doc_indices = self.documents.to_numpy()
        doc_starts = np.append(0, self.batch_ends)[self.lists.offsets]
        join_keys = doc_indices << 32 | self.batch_ends - doc_starts[doc_indices]
        return pa.table(
            {
                "document_end": join_keys,
                index_col: np.arange(len(self.ids), dtype=np.int32),
            }
        )


def find_groups(a: Tokens, b: Tokens) -> pa.Table:
    """Return each group, in order, as its ``document`` and the indices of its last tokens (``a_place``, ``b_place``)."""
    a_ends = a.by_document_end("a_place")
    b_ends = b.by_document_end("b_place")
    shared_ends = a_ends.join(
        b_ends, "document_end", join_type="inner", use_threads=False
    )
    # Both indices increase with the join key, so they can be sorted independently.
    a_indices, b_indices = (
        np.sort(shared_ends[name].to_numpy()) for name in ("a_place", "b_place")
    )
    return pa.table(
        {
            "document": a.documents.take(a_indices),
            "a_place": a_indices,
            "b_place": b_indices,
        }
    )


def find_links(a: Tokens, b: Tokens) -> pa.Table:
    """Return each link, in order, as its ``document`` and its ``pair`` key: A id * 2**32 + B id.

    Each distinct end offset produces one link, between the first A and B tokens that end at or after it.
    """
    end_flags = np.zeros(a.batch_ends.max(initial=0) + 1, np.uint8)
    end_flags[a.batch_ends] = 1
    end_flags[b.batch_ends] |= 2
    end_flags = end_flags[np.flatnonzero(end_flags > 0)]
    a_indices, b_indices = (
        np.cumsum(is_end, dtype=np.int32) - is_end
        for is_end in (end_flags & 1, end_flags >> 1)
    )
    pairs = (
        a.ids.take(a_indices).to_numpy().astype(np.int64) << 32
        | b.ids.take(b_indices).to_numpy()
    )
    return pa.table({"document": a.documents.take(a_indices), "pair": pairs})


def _document_offsets(table: pa.Table, num_documents: int) -> np.ndarray:
    return np.searchsorted(table["document"].to_numpy(), np.arange(num_documents + 1))


def _format_groups(
    groups: pa.Table, a: Tokens, b: Tokens, id_strings: pa.StringArray
) -> pa.StringArray:
    """Format each document's groups as ``a1,a2|b1;a3|b2,b3``."""
    sides = []
    for tokens, last_indices in ((a, groups["a_place"]), (b, groups["b_place"])):
        offsets = np.append(0, last_indices.to_numpy() + 1)
        sides.append(
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, id_strings.take(tokens.ids)), ","
            )
        )
    offsets = _document_offsets(groups, len(a.lists))
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pc.binary_join_element_wise(*sides, "|")), ";"
    )


def _iter_token_batches(
    batches: Iterable[pa.RecordBatch], tokenizers: TokenizerPair
) -> Iterator[tuple[pa.RecordBatch, Tokens, Tokens]]:
    for batch in split_batches_by_size(batches, "a_ids", ALIGNED_BYTES):
        yield batch, Tokens(batch["a_ids"], tokenizers.a), Tokens(
            batch["b_ids"], tokenizers.b
        )


class TokenAligner:
    """Encodes ``documents`` (``doc_id``, ``text``) once with both tokenizers and aligns the checkpointed ids.

    A receives the text with a leading space, while B adds that space itself. Special tokens are never added, and
    their strings are encoded as plain text. A text has no tokens if it is null or empty, or if either tokenizer can't
    round-trip its bytes; for example, B turns U+2581 into a space. Every row is processed, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces empty results. Each text is loaded in
    full by a single task, which uses about 60 bytes of memory per byte of text.
    """

    def __init__(self, documents: DataFrame, tokenizers: TokenizerPair):
        self._tokenizers = tokenizers_bc = (
            documents.sparkSession.sparkContext.broadcast(_PickleByValue(tokenizers))
        )
        text = make_valid_utf8(coalesce("text", lit(""))).cast("binary")
        encoded = documents.select(
            col("doc_id").cast("long"), text.alias("text")
        ).mapInArrow(
            lambda batches: tokenizers_bc.value.encode(
                split_batches_by_size(batches, "text", BATCH_BYTES)
            ),
            "doc_id long, a_ids binary, b_ids binary",
        )
        self.encoded = checkpoint_as_parquet(
            encoded.withColumn("row_key", monotonically_increasing_id()), "token_ids"
        )

    @cached_property
    def link_counts(self) -> DataFrame:
        """Corpus-wide count of ``links`` per (``a_id``, ``b_id``). ``is_best`` flags the highest count for each B id."""
        tokenizers_bc = self._tokenizers

        def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
                total = (
                    pa.concat_tables(counts)
                    .group_by("pair", use_threads=False)
                    .aggregate([("count_all", "sum")])
                )
                return pa.table(
                    {"pair": total["pair"], "links": total["count_all_sum"]}
                ).to_batches()

            partial_counts = []
            for _, a, b in _iter_token_batches(batches, tokenizers_bc.value):
                partial_counts.append(
                    find_links(a, b)
                    .group_by("pair", use_threads=False)
                    .aggregate([([], "count_all")])
                )
                if sum(map(len, partial_counts)) >= GATHERED_PAIRS:
                    yield from merge_counts(partial_counts)
                    partial_counts = []
            if partial_counts:
                yield from merge_counts(partial_counts)

        counts = (
            self.encoded.select("a_ids", "b_ids")
            .mapInArrow(count_links, "pair long, links long")
            .groupBy(
                shiftright("pair", 32).alias("a_id"),
                col("pair").bitwiseAND(2**32 - 1).alias("b_id"),
            )
            .agg(F.sum("links").alias("links"))
        )
        # Skew is bounded: even for a frequent B id, the window partition has at most one row per A id.
        is_best = col("links") == F.max("links").over(Window.partitionBy("b_id"))
        return checkpoint_as_parquet(
            counts.withColumn("is_best", is_best), "link_counts"
        )

    def alignments(self) -> DataFrame:
        """Return one row per document: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and formatted ``groups``.

        ``n_best`` counts the document's links that are the best match for their B id, including ties, and
        ``count_sum`` sums the corpus-wide counts of all its links.
        """
        spark = self.encoded.sparkSession
        tokenizers_bc = self._tokenizers
        pair = shiftleft("a_id", 32).bitwiseOR(col("b_id"))
        counts = self.link_counts.select(pair.alias("pair"), "links", "is_best")
        top_pairs = (
            counts.orderBy(col("links").desc(), "pair")
            .limit(FREQUENT_PAIRS)
            .toArrow()
            .sort_by("pair")
        )
        # Append a zero-count sentinel that sorts after every pair and represents those missing from the lookup table.
        sentinel = {"pair": np.iinfo(np.int64).max, "links": 0, "is_best": False}
        lookup_bc = spark.sparkContext.broadcast(
            {
                name: np.append(top_pairs[name].to_numpy(), value)
                for name, value in sentinel.items()
            }
        )

        def lookup_pair_indices(links: pa.Table) -> np.ndarray:
            dict_encoded = links["pair"].combine_chunks().dictionary_encode()
            lookup_pairs = lookup_bc.value["pair"]
            distinct_pairs = dict_encoded.dictionary.to_numpy()
            indices = np.searchsorted(lookup_pairs, distinct_pairs)
            return np.where(lookup_pairs[indices] == distinct_pairs, indices, -1)[
                dict_encoded.indices.to_numpy()
            ]

        def count_rare_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, a, b in _iter_token_batches(batches, tokenizers_bc.value):
                links = find_links(a, b)
                rare_links = links.filter(lookup_pair_indices(links) < 0).group_by(
                    ["document", "pair"], use_threads=False
                )
                for rare_counts in rare_links.aggregate(
                    [([], "count_all")]
                ).to_batches():
                    row_keys = batch["row_key"].take(rare_counts["document"])
                    yield pa.record_batch(
                        {
                            "row_key": row_keys,
                            "pair": rare_counts["pair"],
                            "held": rare_counts["count_all"],
                        }
                    )

        def summarize_alignments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tokenizers = tokenizers_bc.value
            lookup = lookup_bc.value
            id_strings = pa.array(
                np.arange(max(len(tokenizers.a.lengths), len(tokenizers.b.lengths)))
            ).cast(pa.string())
            for batch, a, b in _iter_token_batches(batches, tokenizers):
                groups = find_groups(a, b)
                links = find_links(a, b)
                indices = lookup_pair_indices(links)
                link_offsets = _document_offsets(links, len(batch))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_a": pc.list_value_length(a.lists).cast(pa.int64()),
                        "n_b": pc.list_value_length(b.lists).cast(pa.int64()),
                        "n_groups": np.diff(_document_offsets(groups, len(batch))),
                        "n_links": np.diff(link_offsets),
                        "n_best": _sum_segments(
                            lookup["is_best"][indices], link_offsets
                        )
                        + batch["n_best"].to_numpy(),
                        "count_sum": _sum_segments(
                            lookup["links"][indices], link_offsets
                        )
                        + batch["count_sum"].to_numpy(),
                        "groups": _format_groups(groups, a, b, id_strings),
                    }
                )

        encoded = self.encoded.withColumns(
            dict.fromkeys(["n_best", "count_sum"], lit(0))
        )
        if len(top_pairs) == FREQUENT_PAIRS:
            # Each remaining pair accounts for at most 1 / FREQUENT_PAIRS of all links, so this join has no hot key.
            rare_totals = (
                self.encoded.mapInArrow(
                    count_rare_links, "row_key long, pair long, held long"
                )
                .join(counts, "pair")
                .groupBy("row_key")
                .agg(
                    F.sum(when(col("is_best"), col("held"))).alias("n_best"),
                    F.sum(col("held") * col("links")).alias("count_sum"),
                )
            )
            encoded = salted_lookup(
                self.encoded, rare_totals, ["row_key"], salt_by="row_key", how="left"
            )
            encoded = encoded.fillna(0, subset=["n_best", "count_sum"])
        return encoded.select(
            "doc_id", "a_ids", "b_ids", "n_best", "count_sum"
        ).mapInArrow(summarize_alignments, ALIGNMENT_SCHEMA)


def tokenizer_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the 50k byte-level BPE with the 32k SentencePiece model on all ``documents``.

    Each document's groups are returned as a digest, ``groups_sha256``, which is empty if the document has no tokens.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = TokenizerPair(
        f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    )
    aligned = TokenAligner(
        spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizers
    ).alignments()
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")
