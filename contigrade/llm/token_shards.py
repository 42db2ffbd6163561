"""Token ids stored in flat binary shards, with an index for constant-time document lookup.

An output folder contains:

- ``tokens-<shard>.bin``: raw little-endian token ids. Read in filename order, the shards hold all documents by
  ascending id.
- ``index-<part>.mph``: a minimal perfect hash over the keys in this hash partition. For n keys it stores n 32-bit
  displacements followed by n ``SLOT_DTYPE`` records, so a lookup takes two reads at computed offsets and no search.
- ``layout.json``, written last: the token id dtype and the number of index partitions.
"""

import itertools
import json
import os
import string
import uuid
from collections.abc import Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from contigrade.functions.skew import salted_lookup
from contigrade.llm.batches import iter_rows, to_batches
from contigrade.scratch import checkpoint_dataframe, new_work_dir
from contigrade.sources.files import staging_folder, task_filesystem

# Bytes of text a task encodes per chunk, and the maximum number of words whose ids it caches between chunks.
CHUNK_BYTES = 8 * 1024 * 1024
KNOWN_WORDS = 500_000
# Shard number = partition id * SHARDS_PER_PARTITION + the shard's index within the partition.
SHARDS_PER_PARTITION = 100_000
# Reads of index entries at most this many bytes apart are coalesced into one.
READ_GAP_BYTES = 64 * 1024

DISPLACEMENT_DTYPE = np.dtype("<i4")
# A document's location: ``offset`` is its token offset within its shard, and ``start`` its token offset across all shards.
SLOT_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<i8"),
        ("offset", "<i8"),
        ("start", "<i8"),
        ("n_tokens", "<i8"),
    ]
)
LOCATION_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "shard", "offset", "start", "n_tokens"], pa.int64())
)
FETCHED_TOKENS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


class TextEncoder:
    """Encodes whole texts to token ids. Works with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self.tokenizer.get_vocab_size() <= 2**16 else "<u4"
        )

    def is_plain_byte_level(self) -> bool:
        """Return whether the tokenizer leaves input bytes unchanged and splits them with the standard byte-level regex."""
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        return (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens.values()
            )
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's end offset in that array."""
        encodings = (
            self.tokenizer.encode(text.decode(), add_special_tokens=False)
            for text in texts
        )
        ids = [np.array(encoding.ids, self.id_type) for encoding in encodings]
        return np.concatenate(ids), np.cumsum([len(text_ids) for text_ids in ids])


class CachingWordEncoder(TextEncoder):
    """Encodes texts with a byte-level BPE tokenizer, caching token ids per word.

    Such a tokenizer never merges past the end of a run of letters, or with a following space. Texts are split at
    those boundaries, only uncached words are tokenized, and the ids are reassembled in their original order.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        if not self.is_plain_byte_level():
            raise ValueError(
                "Only plain byte-level BPE tokenizers can encode word by word."
            )

        added_tokens = self.tokenizer.get_added_tokens_decoder()
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int32)
        for token, token_id in self.tokenizer.get_vocab().items():
            self.token_bytes[token_id] = len(
                token.encode() if token_id in added_tokens else token
            )

        # may_cut[a, b] is True if it is safe to split between bytes a and b. Added tokens are never split.
        self.may_cut = np.zeros((256, 256), bool)
        self.may_cut[ord("!") : ord("~") + 1, ord(" ")] = True
        delimiters = (string.whitespace + string.punctuation + string.digits).encode()
        self.may_cut[np.ix_(list(string.ascii_letters.encode()), list(delimiters))] = (
            True
        )
        for token in added_tokens.values():
            for prev_byte, next_byte in itertools.pairwise(token.content.encode()):
                self.may_cut[prev_byte, next_byte] = False

        self.known_words = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))

    def encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Tokenize each word. To reduce tokenizer calls, adjacent words are concatenated across safe split points."""
        buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
            0
        ].as_buffer()
        data = np.frombuffer(buffer, np.uint8)
        offsets = np.append(0, pc.binary_length(words).to_numpy().cumsum()).astype(
            np.int32
        )
        is_run_boundary = np.ones(len(offsets), bool)
        is_run_boundary[1:-1] = ~self.may_cut[
            data[offsets[1:-1] - 1], data[offsets[1:-1]]
        ]
        is_run_boundary[::128] = True
        runs = pa.StringArray.from_buffers(
            is_run_boundary.sum() - 1, pa.py_buffer(offsets[is_run_boundary]), buffer
        )

        id_arrays = [np.empty(0, self.id_type)]
        for start in range(0, len(runs), 32):
            run_batch = runs.slice(start, 32).to_pylist()
            (encoding,) = self.tokenizer.encode_batch_fast(
                [run_batch], is_pretokenized=True, add_special_tokens=False
            )
            id_arrays.append(np.array(encoding.ids, self.id_type))
        ids = np.concatenate(id_arrays)
        # Split the ids back into words by matching token end offsets to word end offsets.
        return pa.ListArray.from_arrays(
            np.searchsorted(self.token_bytes[ids].cumsum(), offsets, side="right"), ids
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and each text's end offset in that array."""
        buffer = b"".join(texts)
        data = np.frombuffer(buffer, np.uint8)
        text_ends = np.cumsum([len(text) for text in texts])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut[data[:-1], data[1:]]
        # Also split before a space that follows a two-byte character above U+00BF, since none of those is whitespace.
        is_boundary[2:-1] |= (
            (data[2:] == ord(" ")) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        )
        is_boundary[text_ends] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(buffer)
        )

        # Dictionary encoding orders words by first occurrence, so cached words keep their indices.
        num_cached = len(self.known_words)
        dict_encoded = pa.concat_arrays([self.known_words, words]).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self.known_ids, self.encode_words(dict_encoded.dictionary[num_cached:])]
        )
        self.known_words, self.known_ids = (
            dict_encoded.dictionary[:KNOWN_WORDS],
            word_ids[:KNOWN_WORDS],
        )
        ids = word_ids.take(dict_encoded.indices[num_cached:])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(offsets, text_ends)],
        )


def _splitmix64(keys: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    """Return the seeded SplitMix64 hash of each key. Distinct keys never collide for the same seed."""
    value = (
        keys.astype(np.uint64)
        + np.atleast_1d(seeds).astype(np.uint64) * 0x9E3779B97F4A7C15
    )
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9
    value = (value ^ value >> 27) * 0x94D049BB133111EB
    return value ^ value >> 31


def build_perfect_hash(keys: np.ndarray) -> np.ndarray:
    """Compute displacements so that :func:`lookup_slots` maps n distinct keys onto 0 to n - 1 (hash and displace).

    Keys are hashed into n buckets. In descending order of size, each bucket gets the first seed that maps all its keys
    to free slots. Single-key buckets are then assigned a remaining slot directly, encoded as a negative number.
    """
    count = len(keys)
    buckets = (_splitmix64(keys, 0) % count).astype(np.int64)
    bucket_sizes = np.bincount(buckets, minlength=count)
    displacements = np.zeros(count, DISPLACEMENT_DTYPE)
    is_occupied = np.zeros(count, bool)
    bucket_order = np.argsort(buckets, kind="stable")
    for size in range(bucket_sizes.max(), 1, -1):
        pending = bucket_order[bucket_sizes[buckets[bucket_order]] == size].reshape(
            -1, size
        )
        seed = 0
        while len(pending):
            seed += 1
            slots = _splitmix64(keys[pending], seed) % count
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            is_collision_free = (
                (slot_counts[inverse].reshape(slots.shape) == 1) & ~is_occupied[slots]
            ).all(axis=1)
            is_occupied[slots[is_collision_free]] = True
            displacements[buckets[pending[is_collision_free, 0]]] = seed
            pending = pending[~is_collision_free]
    displacements[bucket_sizes == 1] = -1 - np.flatnonzero(~is_occupied)
    return displacements


def _hash_to_slots(keys: np.ndarray, seeds: np.ndarray, count: int) -> np.ndarray:
    """Map each key to one of ``count`` slots using its bucket's displacement."""
    return np.where(
        seeds < 0, -1 - seeds, (_splitmix64(keys, seeds) % count).astype(np.int64)
    )


def lookup_slots(keys: np.ndarray, displacements: np.ndarray) -> np.ndarray:
    """Return each key's slot. Unknown keys also map to a slot and can only be detected by checking its fingerprint."""
    return _hash_to_slots(
        keys,
        displacements[_splitmix64(keys, 0) % len(displacements)],
        len(displacements),
    )


def read_slots(index_file: pa.NativeFile, keys: np.ndarray) -> np.ndarray:
    """Read each key's ``SLOT_DTYPE`` record from an index file. One key takes two small reads, regardless of file size."""

    def read_entries(
        base_offset: int, dtype: np.dtype, positions: np.ndarray
    ) -> np.ndarray:
        entries = np.empty(len(positions), dtype)
        order = np.argsort(positions)
        gaps = np.flatnonzero(
            np.diff(positions[order]) * dtype.itemsize > READ_GAP_BYTES
        )
        for run in np.split(order, gaps + 1):
            first, last = positions[run[[0, -1]]].tolist()
            buffer = index_file.read_at(
                (last - first + 1) * dtype.itemsize,
                base_offset + first * dtype.itemsize,
            )
            entries[run] = np.frombuffer(buffer, dtype)[positions[run] - first]
        return entries

    count = index_file.size() // (DISPLACEMENT_DTYPE.itemsize + SLOT_DTYPE.itemsize)
    seeds = read_entries(
        0, DISPLACEMENT_DTYPE, (_splitmix64(keys, 0) % count).astype(np.int64)
    )
    return read_entries(
        count * DISPLACEMENT_DTYPE.itemsize,
        SLOT_DTYPE,
        _hash_to_slots(keys, seeds, count),
    )


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    tokens_per_shard: int = 2**27,
    index_keys: int = 500_000,
) -> None:
    """Encode each document's full ``text``, append ``end_id``, and write the shards and index to ``folder``.

    A shard is closed after the chunk that brings it to ``tokens_per_shard``, and each index partition holds at most
    about ``index_keys`` keys. Task retries are idempotent: a file's content depends only on its partition, and it is
    moved out of staging once complete. Any tokenizer from the ``tokenizers`` library is supported, and only the
    driver needs access to its file.

    Null text is treated as empty and produces only the end id. Invalid UTF-8 is replaced with U+FFFD before encoding.
    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the first in text sort order. Other
    columns are ignored. Empty input produces a valid folder with no shards. Raises ``FileExistsError`` if the folder
    contains output from a previous run.
    """
    spark = documents.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokenizer_json_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    base_encoder = TextEncoder(tokenizer_json_bc.value)
    id_type = base_encoder.id_type
    encoder_class = (
        CachingWordEncoder if base_encoder.is_plain_byte_level() else TextEncoder
    )
    if not 0 <= end_id <= np.iinfo(id_type).max:
        raise ValueError(
            f"The end id {end_id} doesn't fit this vocabulary's ids of {id_type.itemsize} bytes."
        )
    filesystem, root = task_filesystem(spark, folder)
    existing_files = filesystem.get_file_info(
        fs.FileSelector(root, allow_not_found=True)
    )
    if any(
        file.base_name.startswith(("tokens-", "index-", "layout.json"))
        for file in existing_files
    ):
        raise FileExistsError(f"{folder} already holds token shards.")

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, bytes]]:
        chunk, size = {}, 0
        for doc_id, rows in itertools.groupby(iter_rows(batches), key=itemgetter(0)):
            chunk[doc_id] = next(rows)[1]
            size += len(chunk[doc_id]) + 100
            if size >= CHUNK_BYTES:
                yield chunk
                chunk, size = {}, 0
        if chunk:
            yield chunk

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        chunks, encoder = iter_chunks(batches), None
        for shard, first_chunk in enumerate(
            chunks, TaskContext.get().partitionId() * SHARDS_PER_PARTITION
        ):
            encoder = encoder or encoder_class(tokenizer_json_bc.value)
            temp_path = f"{staging}/{uuid.uuid4().hex}"
            tokens_written = 0
            with filesystem.open_output_stream(temp_path) as stream:
                for chunk in itertools.chain([first_chunk], chunks):
                    ids, ends = encoder.encode(list(chunk.values()))
                    stream.write(np.insert(ids, ends, end_id).tobytes())
                    n_tokens = np.diff(ends, prepend=0).astype(np.int64) + 1
                    offsets = tokens_written + n_tokens.cumsum() - n_tokens
                    yield pa.record_batch(
                        {
                            "doc_id": list(chunk),
                            "shard": [shard] * len(chunk),
                            "offset": offsets,
                            "n_tokens": n_tokens,
                        }
                    )
                    tokens_written += n_tokens.sum()
                    if tokens_written >= tokens_per_shard:
                        break
            filesystem.move(temp_path, f"{root}/tokens-{shard:012d}.bin")

    sorted_documents = (
        documents.where(col("doc_id").isNotNull())
        .select("doc_id", "text")
        .repartitionByRange(num_partitions, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", make_valid_utf8(coalesce("text", lit(""))).cast("binary"))
    )
    with staging_folder(filesystem, root) as staging:
        locations = sorted_documents.mapInArrow(
            write_shards, "doc_id long, shard long, offset long, n_tokens long"
        )
        checkpointed_locations = checkpoint_dataframe(locations)
    # Aggregate first so the running total scans one row per shard instead of one per document.
    shard_starts = (
        checkpointed_locations.groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
        .select(
            "shard",
            (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias(
                "shard_start"
            ),
        )
    )
    index_parts = max(num_partitions, checkpointed_locations.count() // index_keys + 1)

    def write_index(key: tuple, locations: pa.Table) -> pa.Table:
        keys = locations["doc_id"].to_numpy()
        displacements = build_perfect_hash(keys)
        slots = np.zeros(len(keys), SLOT_DTYPE)
        positions = lookup_slots(keys, displacements)
        slots["fingerprint"][positions] = _splitmix64(keys, -1)
        for name in SLOT_DTYPE.names[1:]:
            slots[name][positions] = locations[name].to_numpy()
        temp_path = f"{staging}/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            stream.write(displacements.tobytes() + slots.tobytes())
        filesystem.move(temp_path, f"{root}/index-{key[0].as_py():06d}.mph")
        return pa.table({"keys": [len(keys)]})

    locations_by_part = (
        salted_lookup(checkpointed_locations, shard_starts, ["shard"], salt_by="doc_id")
        .withColumn("start", col("shard_start") + col("offset"))
        .withColumn("part", pmod(xxhash64("doc_id"), lit(index_parts)))
        .groupBy("part")
    )
    with staging_folder(filesystem, root) as staging:
        locations_by_part.applyInArrow(write_index, "keys long").write.format(
            "noop"
        ).mode("append").save()
    with filesystem.open_output_stream(f"{root}/layout.json") as stream:
        stream.write(
            json.dumps(
                {"id_type": id_type.str, "end_id": end_id, "index_parts": index_parts}
            ).encode()
        )


def fetch_tokens(keys: DataFrame, folder: str) -> DataFrame:
    """Look up each ``doc_id`` of ``keys`` in the index in ``folder`` and read its token ids from the shards.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids``, packed as little-endian unsigned 32-bit integers.
    Null and unknown keys are dropped, and duplicate keys produce a single row.
    """
    filesystem, root = task_filesystem(keys.sparkSession, folder)
    with filesystem.open_input_stream(f"{root}/layout.json") as stream:
        layout = json.loads(stream.read())
    id_type = np.dtype(layout["id_type"])

    def lookup_locations(key: tuple, requested_keys: pa.Table) -> pa.Table:
        path = f"{root}/index-{key[0].as_py():06d}.mph"
        if not filesystem.get_file_info(path).is_file:
            return LOCATION_SCHEMA.empty_table()
        doc_ids = requested_keys["doc_id"].to_numpy()
        with filesystem.open_input_file(path) as index_file:
            slots = read_slots(index_file, doc_ids)
        locations = pa.table(
            [doc_ids, *(slots[name] for name in SLOT_DTYPE.names[1:])],
            schema=LOCATION_SCHEMA,
        )
        return locations.filter(slots["fingerprint"] == _splitmix64(doc_ids, -1))

    def read_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard, locations in itertools.groupby(
            iter_rows(batches), key=itemgetter(1)
        ):
            with filesystem.open_input_file(
                f"{root}/tokens-{shard:012d}.bin"
            ) as shard_file:
                for doc_id, _, offset, start, n_tokens in locations:
                    buffer = shard_file.read_at(
                        n_tokens * id_type.itemsize, offset * id_type.itemsize
                    )
                    yield doc_id, start, n_tokens, np.frombuffer(
                        buffer, id_type, n_tokens
                    ).astype("<u4").tobytes()

    return (
        keys.select(col("doc_id").cast("long"))
        .dropna()
        .distinct()
        .withColumn("part", pmod(xxhash64("doc_id"), lit(layout["index_parts"])))
        .groupBy("part")
        .applyInArrow(lookup_locations, from_arrow_schema(LOCATION_SCHEMA))
        # Partition by offset range so each task reads ranges of a few million ids in file order.
        .repartition(layout["index_parts"], "shard", shiftright("offset", 21))
        .sortWithinPartitions("shard", "offset")
        .mapInArrow(
            lambda batches: to_batches(read_ids(batches), FETCHED_TOKENS_SCHEMA),
            from_arrow_schema(FETCHED_TOKENS_SCHEMA),
        )
    )


def token_shard_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all ``documents`` as token shards, read each back through the index, and return its location and checksum.

    The tokenizer defaults to ``$TOKENIZER_DIR/byte_bpe_50k.json``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = output_dir or new_work_dir(spark, "token-shards")
    write_token_shards(
        documents,
        folder,
        tokenizer_path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json",
    )
    return fetch_tokens(documents, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
