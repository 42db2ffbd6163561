"""Document deduplication: exact duplicates by content hash, near duplicates by MinHash LSH.

Both jobs first reduce each text to a compact fingerprint and compare those. Only the texts of candidate duplicates
are shuffled for full verification. A single duplicate group may contain a third of the corpus, so no step collects
a whole group in one task or enumerates all of its pairs.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftright,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from contigrade.functions.graph import connected_components
from contigrade.functions.skew import LOOKUP_ROWS, salted_join, salted_lookup
from contigrade.llm.batches import iter_rows, to_batches
from contigrade.scratch import checkpoint_dataframe

# Matches whitespace runs that are not already a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# Approximate number of documents per cell, a salted subset of a hash group that is compared in one task.
CELL_ROWS = 50_000

SHINGLE_WORDS = 5
BAND_ROWS = 6
# Probability that a pair exactly at the threshold shares no LSH band. Determines the number of bands.
MISS_RATE = 2e-5
# A pair is verified exactly unless its signature similarity is this many standard deviations below the threshold.
SIGNATURE_MARGIN = 5.0
# Number of bins in the parity bitmap. Each bit records whether its bin has an odd number of shingles.
PARITY_BINS = 1024
# Buckets are searched in blocks of roughly this many shingles or documents, whichever limit is reached first.
BLOCK_SHINGLES = 250_000
BLOCK_DOCUMENTS = 250
# A bucket is hot if the documents outside its largest component fill more than this many blocks.
HOT_BUCKET_BLOCKS = 2

SKETCH_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "text_key", "n_shingles"], pa.int64())
    | dict.fromkeys(["set_hash", "minima", "parities"], pa.binary())
)
CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(["tile", "doc_id", "label", "place"], pa.int64())
    | {"partners": pa.binary()}
)
SHINGLE_LIST_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "label": pa.int64(), "shingles": pa.list_(pa.int64())}
)
EDGE_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})


def find_exact_duplicates(documents: DataFrame, hash_digits: int = 32) -> DataFrame:
    """Group documents whose texts are equal after collapsing whitespace runs to one space. Uses no Python UDFs.

    Documents are grouped by the first ``hash_digits`` hex digits of the text's SHA-256, 128 bits by default. The
    full texts are compared within each group, so a hash collision never merges different texts.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest id with that text), ``group_size``,
    ``kept`` and ``text_sha256``. Null texts are treated as empty. Every occurrence of a repeated row is counted, and
    only one is ``kept``. Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    Very long texts are hashed in place and shuffled only if they have a duplicate.
    """
    texts = (
        documents.where(col("doc_id").isNotNull())
        .select(
            "doc_id",
            regexp_replace(
                coalesce("text", lit("")), IRREGULAR_WHITESPACE_PATTERN, " "
            ).alias("text"),
        )
        .withColumn("text_sha256", sha2("text", 256))
    )
    digests = checkpoint_dataframe(texts.drop("text")).withColumn(
        "content_hash", unhex(substring("text_sha256", 1, hash_digits))
    )
    duplicate_hashes = (
        digests.groupBy("content_hash")
        .count()
        .where(col("count") > 1)
        .select("content_hash", ceil(col("count") / CELL_ROWS).alias("cells"))
    )
    digests = checkpoint_dataframe(
        salted_lookup(
            digests, duplicate_hashes, ["content_hash"], salt_by="doc_id", how="left"
        )
    )

    # Grouping by text performs the byte-for-byte comparison. Large hash groups are first salted into cells, so
    # each distinct text is compared with the rest of the group only once per cell.
    candidates = (
        digests.where(col("cells").isNotNull())
        .select(
            "doc_id", "content_hash", pmod(xxhash64("doc_id"), "cells").alias("cell")
        )
        .distinct()
    )
    cells = checkpoint_dataframe(
        salted_lookup(
            documents.select("doc_id", "text"), candidates, ["doc_id"], salt_by="text"
        )
        .withColumn(
            "text",
            regexp_replace(
                coalesce("text", lit("")), IRREGULAR_WHITESPACE_PATTERN, " "
            ),
        )
        .groupBy("content_hash", "cell", "text")
        .agg(sort_array(collect_list("doc_id")).alias("doc_ids"))
        .withColumn("text_sha256", sha2("text", 256))
        # The join on doc_id returns every text for that id, so keep only those that match the hash.
        .where(unhex(substring("text_sha256", 1, hash_digits)) == col("content_hash"))
    )
    text_window = Window.partitionBy("content_hash", "text")
    groups = cells.select(
        "text_sha256",
        "cell",
        F.min(col("doc_ids")[0]).over(text_window).alias("keep_id"),
        F.sum(F.size("doc_ids")).over(text_window).alias("group_size"),
    )
    verified_docs = (
        cells.drop("text")
        .join(groups, ["text_sha256", "cell"])
        .select(
            posexplode("doc_ids").alias("position", "doc_id"),
            "keep_id",
            "group_size",
            "text_sha256",
        )
        .withColumn("kept", (col("doc_id") == col("keep_id")) & (col("position") == 0))
        .drop("position")
    )
    unique_docs = digests.where(col("cells").isNull()).select(
        "doc_id",
        col("doc_id").alias("keep_id"),
        lit(1).cast("long").alias("group_size"),
        lit(True).alias("kept"),
        "text_sha256",
    )
    return unique_docs.unionByName(verified_docs)


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, with all their columns.

    A repeated row is kept once, and different texts with the same id are deduplicated independently.
    """
    keep_flags = checkpoint_dataframe(
        find_exact_duplicates(documents).select("doc_id", "kept", "text_sha256")
    )
    duplicate_ids = (
        keep_flags.groupBy("doc_id")
        .agg(bool_and("kept").alias("all_stay"), bool_or("kept").alias("some_stay"))
        .where(~col("all_stay"))
        .drop("all_stay")
    )
    rows = documents.where(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    kept_by_id = salted_lookup(
        rows,
        duplicate_ids.select("doc_id"),
        ["doc_id"],
        salt_by="row.text",
        how="left_anti",
    )

    # Filtering by id is enough unless only some of an id's rows are kept. Rehash only those texts to tell them apart.
    partially_kept_ids = checkpoint_dataframe(
        duplicate_ids.where(col("some_stay")).select("doc_id")
    )
    if partially_kept_ids.isEmpty():
        return kept_by_id.select("row.*")
    text_sha256 = sha2(
        regexp_replace(
            coalesce("row.text", lit("")), IRREGULAR_WHITESPACE_PATTERN, " "
        ),
        256,
    )
    kept_by_text = (
        salted_lookup(rows, partially_kept_ids, ["doc_id"], salt_by="row.text")
        .withColumn("text_sha256", text_sha256)
        .dropDuplicates(["doc_id", "text_sha256"])
        .join(keep_flags.where(col("kept")), ["doc_id", "text_sha256"], "left_semi")
    )
    return kept_by_id.select("row.*").union(kept_by_text.select("row.*"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table and map each document to the one kept from its exact-duplicate group."""
    return find_exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def hash_shingles(text: bytes | None) -> np.ndarray:
    """Return sorted 64-bit hashes of a text's distinct shingles, with A-Z lowercased. A short text is one shingle."""
    words = (text or b"").lower().split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    shingles = word_hashes[: len(words) - width + 1]
    for offset in range(1, width):
        shingles = (shingles ^ shingles >> 29) * 0x9E3779B97F4A7C15 + word_hashes[
            offset : offset + len(shingles)
        ]
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


class MinHasher:
    """Computes MinHash signatures with enough multiply-add hash functions to detect pairs at a given threshold."""

    def __init__(self, threshold_pct: int):
        if not 0 < threshold_pct < 100:
            raise ValueError("The threshold is a percentage between 0 and 100.")
        self.threshold_pct = threshold_pct
        similarity = threshold_pct / 100
        self.bands = math.ceil(
            math.log(MISS_RATE) / math.log(1 - similarity**BAND_ROWS)
        )
        self.size = self.bands * BAND_ROWS
        stddev = math.sqrt(self.size * similarity * (1 - similarity))
        self.min_agreeing = self.size * similarity - SIGNATURE_MARGIN * stddev
        self.factors, self.addends = np.random.default_rng(0).integers(
            2**32, size=(2, self.size, 1), dtype=np.uint32
        )
        self.factors |= 1

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a shingle set, with each minimum XOR-folded to 16 bits."""
        keys = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(self.size, 2**32 - 1, np.uint32)
        for start in range(0, len(keys), 1024):
            hashes = self.factors * keys[start : start + 1024]
            hashes += self.addends
            np.minimum(min_hashes, hashes.min(axis=1), out=min_hashes)
        return (min_hashes ^ min_hashes >> 16).astype("<u2")


def compute_parity_bitmap(shingles: np.ndarray) -> bytes:
    """Return a bitmap with a bit set for each bin that contains an odd number of shingles.

    Shared shingles cancel out, so the Hamming distance is a lower bound on the number of differing shingles (Sandes
    et al., "Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020).
    """
    counts = np.bincount(shingles.view(np.int64) % PARITY_BINS, minlength=PARITY_BINS)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def may_reach_threshold(
    sketches: np.ndarray, probe: np.void, threshold_pct: int
) -> np.ndarray:
    """Flag the ``sketches`` whose ``size`` and ``parities`` allow a match with ``probe``. Has no false negatives."""
    hamming_distance = np.bitwise_count(sketches["parities"] ^ probe["parities"]).sum(
        axis=1, dtype=np.int64
    )
    min_difference = np.maximum(
        hamming_distance, np.abs(sketches["size"] - probe["size"])
    )
    return (100 + threshold_pct) * min_difference <= (100 - threshold_pct) * (
        sketches["size"] + probe["size"]
    )


def _find_tile_candidates(
    members: Iterator[tuple], hasher: MinHasher
) -> Iterator[tuple]:
    """Compare a tile's probe-side signatures with earlier build-side ones and yield ``CANDIDATE_SCHEMA`` rows.

    A pair is skipped if it is already connected, if it shares a band before ``band`` (another tile handles it), or
    if its sizes, parity bitmaps or signatures rule it out. Only members of the remaining pairs are yielded, once each:
    build-side rows with their index in ``place``, probe-side rows with a bitmap of candidate indices in ``partners``.
    """
    fields = [
        ("label", "i8"),
        ("size", "i8"),
        ("minima", "<u2", hasher.size),
        ("parities", "u8", PARITY_BINS // 64),
    ]
    sketches = np.empty(2, np.dtype(fields, align=True))
    build_rows = []
    matched_indices = set()
    for (
        tile,
        doc_id,
        band,
        label,
        is_build,
        is_probe,
        size,
        signature,
        parities,
    ) in members:
        index, match_bitmap = len(build_rows), b""
        if index == len(sketches):
            sketches = np.concatenate([sketches, sketches])
        sketches[index] = (
            label,
            size,
            np.frombuffer(signature, "<u2"),
            np.frombuffer(parities, "u8"),
        )
        if is_probe and index:
            probe = sketches[index]
            build_side = sketches[:index]
            is_candidate = (build_side["label"] != label) & may_reach_threshold(
                build_side, probe, hasher.threshold_pct
            )
            if is_candidate.any():
                matches = build_side["minima"][is_candidate] == probe["minima"]
                in_prior_band = (
                    matches.reshape(-1, hasher.bands, BAND_ROWS)[:, :band]
                    .all(axis=2)
                    .any(axis=1)
                )
                is_candidate[np.flatnonzero(is_candidate)] = ~in_prior_band & (
                    matches.sum(axis=1) >= hasher.min_agreeing
                )
            if is_candidate.any():
                match_bitmap = np.packbits(is_candidate).tobytes()
                matched_indices.update(np.flatnonzero(is_candidate).tolist())
        if is_build:
            build_rows.append((tile, doc_id, label, index, match_bitmap))
        elif match_bitmap:
            yield tile, doc_id, label, None, match_bitmap
    yield from (
        row
        for index, row in enumerate(build_rows)
        if row[-1] or index in matched_indices
    )


def _verify_tile_candidates(
    candidates: Iterator[tuple], hasher: MinHasher
) -> Iterator[tuple[int, int]]:
    """Verify :func:`_find_tile_candidates` pairs by exact Jaccard similarity and yield edges that merge components."""
    build_sets, labels = {}, np.zeros(0, np.int64)
    for _, label, index, match_bitmap, text in candidates:
        shingle_set = set(hash_shingles(text).tolist())
        for build_index in np.flatnonzero(
            np.unpackbits(np.frombuffer(match_bitmap, np.uint8))
        ).tolist():
            if labels[build_index] == label:
                continue
            overlap = len(shingle_set & build_sets[build_index])
            if 100 * overlap >= hasher.threshold_pct * (
                len(shingle_set) + len(build_sets[build_index]) - overlap
            ):
                yield label, int(labels[build_index])
                labels[labels == labels[build_index]] = label
        # Duplicate input rows arrive multiple times with the same index.
        if index is not None and index not in build_sets:
            build_sets[index], labels = shingle_set, np.append(
                labels, np.full(index + 1 - len(labels), label)
            )


def _tile_id(group_col: str, tile_index: Column) -> Column:
    """Assign consecutive ids to a group's tiles so that large groups are distributed evenly across partitions."""
    return shiftright(xxhash64(group_col), 1) + tile_index


def _apply_per_tile(
    rows: DataFrame,
    order: list,
    tile_fn: Callable,
    hasher: MinHasher,
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``tile_fn`` to each tile's ``rows``, sorted by ``order``. The first column must be ``tile``."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, members in itertools.groupby(iter_rows(batches), key=itemgetter(0)):
            yield from tile_fn(members, hasher)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.repartitionById(
            num_partitions, pmod("tile", lit(num_partitions)).cast("int")
        )
        .sortWithinPartitions("tile", *order)
        .mapInArrow(
            lambda batches: to_batches(process_partition(batches), schema),
            from_arrow_schema(schema),
        )
    )


def _candidates(
    assignments: DataFrame, signatures: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Join signatures to tile assignments and find candidates per tile (a set of documents compared in one task).

    An assignment has ``doc_id``, ``tile``, its bucket's ``band``, the document's current component ``label``, and
    flags for the in-memory build side (``held``) and the probe side (``probes``). Both may be set. Probe-only rows
    are sorted last and streamed, so their number is not limited by memory.
    """
    columns = ["tile", "doc_id", "band", "label", "held", "probes"]
    with_signatures = (
        assignments.select(*columns)
        .join(signatures, "doc_id")
        .select(*columns, "n_shingles", "minima", "parities")
    )
    return _apply_per_tile(
        with_signatures,
        ["probes", "doc_id"],
        _find_tile_candidates,
        hasher,
        CANDIDATE_SCHEMA,
    )


def _confirmed_links(
    assignments: DataFrame, signatures: DataFrame, texts: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return verified edges, filtering tiles by signature first so that texts are fetched only for candidate pairs."""
    with_texts = salted_lookup(
        texts, _candidates(assignments, signatures, hasher), ["doc_id"], salt_by="text"
    )
    candidates = with_texts.select("tile", "label", "place", "partners", "text")
    return _apply_per_tile(
        candidates,
        [col("place").asc_nulls_last()],
        _verify_tile_candidates,
        hasher,
        EDGE_SCHEMA,
    )


def _find_candidate_buckets(members: DataFrame) -> DataFrame:
    """Return buckets with multiple ``party`` groups, with block counts for the largest group and for the rest.

    Members of the same group do not need to be compared with each other. The smaller groups are replicated to every
    block of the largest, so the fewer members they have, the more finely the largest can be split.
    """
    remaining_weight = F.sum("weight") - F.max("weight")
    main_block_weight = least(
        greatest(remaining_weight, lit(BLOCK_SHINGLES // 16)), lit(BLOCK_SHINGLES)
    )
    return (
        members.groupBy("bucket", "party")
        .agg(
            F.sum(greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))).alias(
                "weight"
            )
        )
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "party"))["party"].alias("main_party"),
            ceil(F.max("weight") / main_block_weight).alias("main_blocks"),
            ceil(remaining_weight / BLOCK_SHINGLES).alias("stray_blocks"),
        )
        .where(col("stray_blocks") > 0)
    )


def _build_prefix_buckets(
    hot_docs: DataFrame, texts: DataFrame, threshold_pct: int
) -> DataFrame:
    """Bucket documents (``doc_id``, ``label``) by their rarest shingles so that every matching pair shares a bucket.

    Documents that share a long passage collide in the same LSH bands without being duplicates. Prefix filtering
    orders each document's shingles rarest first. The first shingle that two matching sets share must come early enough
    in both for the rest to reach the required overlap, and earlier still in the smaller set (Xiao et al., "Efficient
    similarity joins for near duplicate detection", 2008). The common passage sorts last, so it forms no bucket.
    Members in which a bucket's shingle comes too late for them to be the smaller set share one ``party`` group, or
    are dropped if it comes too late to match even the bucket's shortest candidate.
    """

    def compute_shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, label, text in iter_rows(batches):
            yield doc_id, label, hash_shingles(text).view(np.int64)

    shingle_lists = checkpoint_dataframe(
        hot_docs.join(texts, "doc_id")
        .dropDuplicates(["doc_id"])
        .mapInArrow(
            lambda batches: to_batches(
                compute_shingle_lists(batches), SHINGLE_LIST_SCHEMA
            ),
            from_arrow_schema(SHINGLE_LIST_SCHEMA),
        )
    )
    shingles = shingle_lists.select(
        "doc_id",
        "label",
        F.size("shingles").cast("long").alias("n_shingles"),
        explode("shingles").alias("bucket"),
    )
    size = col("n_shingles")
    frequency_window = Window.partitionBy("doc_id").orderBy("count", "bucket")
    may_be_smaller = (100 + threshold_pct) * col("left") >= 2 * threshold_pct * size
    prefixes = checkpoint_dataframe(
        salted_join(
            shingles,
            shingles.groupBy("bucket").count(),
            ["bucket"],
            "doc_id",
            LOOKUP_ROWS,
        )
        .withColumn("left", size + 1 - row_number().over(frequency_window))
        .where((100 * col("left") >= threshold_pct * size) & (col("count") > 1))
        .withColumn("party", when(may_be_smaller, col("label")))
    )
    # Shingles from the same phrase produce buckets with identical members, so keep only the first.
    distinct_buckets = (
        prefixes.groupBy("count", "bucket")
        .agg(
            array(
                *[bit_xor(xxhash64(lit(seed), "doc_id", "party")) for seed in (1, 2)]
            ).alias("members"),
            F.min(when(col("party").isNotNull(), size)).alias("shortest"),
        )
        .groupBy("members", "shortest")
        .agg(F.min(struct("count", "bucket"))["bucket"].alias("bucket"))
        .select("bucket", "shortest", lit(0).alias("band"))
    )
    return (
        salted_join(prefixes, distinct_buckets, ["bucket"], "doc_id", LOOKUP_ROWS)
        .where(
            (100 + threshold_pct) * col("left")
            >= threshold_pct * (size + col("shortest"))
        )
        .select("bucket", "band", "doc_id", "n_shingles", "label", "party")
    )


def find_near_duplicates(documents: DataFrame, threshold_pct: int = 80) -> DataFrame:
    """Group documents into connected components, where an edge joins two documents whose five-word shingle sets
    have a Jaccard similarity of at least ``threshold_pct`` percent.

    Documents whose MinHash signatures match in a band share a bucket. Each is first compared only with the bucket's
    representative (``leader``), which connects most duplicates in linear time. Buckets that still span multiple
    components are then searched exhaustively, block by block. Members of hot buckets are first rebucketed by prefix
    filtering, which is exact, so no bucket is capped and no edge within a bucket is lost. Both passes compare
    signatures; texts are shuffled only to verify the remaining candidate pairs on their full shingle sets. A pair is
    missed only if it shares no band, which has a probability of at most ``MISS_RATE``.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and
    ``kept``. A null or blank text has no shingles and matches nothing. Rows with a null id are dropped. Rows with
    the same id are treated as one document, using the text with the smallest hash. Other columns are ignored, and
    empty input returns no rows. Very long texts need about 100 bytes of memory per word.
    """
    hasher = MinHasher(threshold_pct)
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    all_texts = documents.where(col("doc_id").isNotNull()).select(
        "doc_id", xxhash64("text").alias("text_key"), col("text").cast("binary")
    )

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, text_key, text in iter_rows(batches):
            shingles = hash_shingles(text)
            set_hash = xxh3_128_digest(shingles.tobytes())
            yield doc_id, text_key, len(shingles), set_hash, hasher.minima(
                shingles
            ).tobytes(), compute_parity_bitmap(shingles)

    all_sketches = checkpoint_dataframe(
        all_texts.mapInArrow(
            lambda batches: to_batches(compute_sketches(batches), SKETCH_SCHEMA),
            from_arrow_schema(SKETCH_SCHEMA),
        )
    )
    ambiguous_ids = checkpoint_dataframe(
        all_sketches.groupBy("doc_id")
        .agg(nullif(F.min("text_key"), F.max("text_key")).alias("chosen_key"))
        .where(col("chosen_key").isNotNull())
    )

    def select_canonical_text(rows: DataFrame) -> DataFrame:
        return (
            salted_lookup(
                rows, ambiguous_ids, ["doc_id"], salt_by="text_key", how="left"
            )
            .where(col("text_key") == coalesce("chosen_key", "text_key"))
            .drop("text_key", "chosen_key")
        )

    sketches = select_canonical_text(all_sketches)
    # Deduplicate identical shingle sets so that only the smallest doc_id of each is searched.
    distinct_sets = checkpoint_dataframe(
        sketches.where(col("n_shingles") > 0)
        .groupBy("set_hash", "n_shingles", "minima", "parities")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )

    band_hashes = [
        xxhash64(
            lit(band), substring("minima", 2 * BAND_ROWS * band + 1, 2 * BAND_ROWS)
        )
        for band in range(hasher.bands)
    ]
    doc_bands = distinct_sets.select(
        "doc_id", "n_shingles", posexplode(array(*band_hashes)).alias("band", "bucket")
    )
    buckets = (
        doc_bands.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("bucket_size"))
        .where(col("bucket_size") > 1)
    )
    members = checkpoint_dataframe(
        salted_join(doc_bands, buckets, ["bucket"], "doc_id", LOOKUP_ROWS)
    )
    signatures = checkpoint_dataframe(
        salted_lookup(
            distinct_sets, members.select("doc_id").distinct(), ["doc_id"], "set_hash"
        )
    )
    texts = checkpoint_dataframe(
        select_canonical_text(
            salted_lookup(
                all_texts, signatures.select("doc_id"), ["doc_id"], "text_key"
            )
        )
    )

    # First pass: spread each bucket's other members across partitions and replicate its leader to each of them.
    leader_pairs = (
        members.where(col("doc_id") != col("leader"))
        .select("doc_id", "leader")
        .withColumn(
            "tile", _tile_id("leader", pmod(xxhash64("doc_id"), lit(num_partitions)))
        )
    )
    assignments = (
        leader_pairs.select(
            "tile", posexplode(array("leader", "doc_id")).alias("side", "doc_id")
        )
        .distinct()
        .withColumns({"held": col("side") == 0, "probes": col("side") == 1})
        .withColumns({"band": lit(0), "label": col("doc_id")})
    )
    initial_components = connected_components(
        _confirmed_links(assignments, signatures, texts, hasher)
    ).toDF("doc_id", "label")

    # Second pass: skip pairs within a bucket's largest component, and the leader, which the first pass covered.
    labelled_members = checkpoint_dataframe(
        members.where((col("bucket_size") > 2) & (col("doc_id") != col("leader")))
        .join(initial_components, "doc_id", "left")
        .select(
            "bucket",
            "band",
            "doc_id",
            "n_shingles",
            coalesce("label", "doc_id").alias("label"),
        )
    ).withColumn("party", col("label"))
    candidate_buckets = checkpoint_dataframe(_find_candidate_buckets(labelled_members))
    hot_buckets = candidate_buckets.where(col("stray_blocks") > HOT_BUCKET_BLOCKS)
    hot_buckets = hot_buckets.select("bucket", lit(True).alias("is_crowded"))
    if not hot_buckets.isEmpty():
        flagged_members = checkpoint_dataframe(
            salted_join(
                labelled_members,
                hot_buckets,
                ["bucket"],
                "doc_id",
                LOOKUP_ROWS,
                how="left",
            )
        )
        hot_docs = (
            flagged_members.where(col("is_crowded"))
            .select("doc_id", "label")
            .distinct()
        )
        # Prefix buckets cover all matches among hot-bucket documents, so their other buckets treat them as one group.
        non_hot_members = (
            flagged_members.where(col("is_crowded").isNull())
            .join(
                hot_docs.select("doc_id", lit(True).alias("in_crowd")), "doc_id", "left"
            )
            .withColumn("party", when(col("in_crowd").isNull(), col("label")))
            .select(*labelled_members.columns)
        )
        labelled_members = checkpoint_dataframe(
            non_hot_members.unionByName(
                _build_prefix_buckets(hot_docs, texts, threshold_pct)
            )
        )
        candidate_buckets = _find_candidate_buckets(labelled_members)

    # Blocks outside the largest group are numbered first. A tile buffers one and probes it with the same or a later block.
    is_minority = ~col("party").eqNullSafe(col("main_party"))
    minority_blocks = col("stray_blocks")
    block = when(is_minority, pmod(xxhash64("doc_id"), minority_blocks)).otherwise(
        minority_blocks + pmod(xxhash64("doc_id"), "main_blocks")
    )
    last_paired_block = (
        minority_blocks - 1 + when(is_minority, col("main_blocks")).otherwise(0)
    )
    pair_cols = ("block", "partner")
    assignments = (
        salted_join(
            labelled_members, candidate_buckets, ["bucket"], "doc_id", LOOKUP_ROWS
        )
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), last_paired_block)))
        .withColumn(
            "tile",
            _tile_id(
                "bucket", least(*pair_cols) + minority_blocks * greatest(*pair_cols)
            ),
        )
        .withColumns(
            {
                "held": col("block") <= col("partner"),
                "probes": col("block") >= col("partner"),
            }
        )
    )
    merged_labels = connected_components(
        _confirmed_links(assignments, signatures, texts, hasher)
    ).toDF("label", "merged_label")

    labelled_sets = distinct_sets.join(initial_components, "doc_id", "left").select(
        "set_hash", "doc_id", "copies", coalesce("label", "doc_id").alias("label")
    )
    components = (
        salted_lookup(
            labelled_sets, merged_labels, ["label"], salt_by="doc_id", how="left"
        )
        .withColumn("component_id", coalesce("merged_label", "label"))
        .where((col("copies") > 1) | (col("component_id") != col("doc_id")))
        .select("set_hash", "component_id")
    )
    return (
        salted_lookup(
            sketches.drop("minima", "parities"),
            components,
            ["set_hash"],
            salt_by="doc_id",
            how="left",
        )
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.min(least("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", col("doc_id") == col("component_id"))
    )


def drop_near_duplicates(documents: DataFrame, threshold_pct: int = 80) -> DataFrame:
    """Return the document with the smallest id in each :func:`find_near_duplicates` group, with all its columns.

    Rows with the same id are kept or dropped together. Rows with a null id are dropped.
    """
    duplicate_ids = (
        find_near_duplicates(documents, threshold_pct)
        .where(~col("kept"))
        .select("doc_id")
    )
    rows = documents.where(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    return salted_lookup(
        rows, duplicate_ids, ["doc_id"], salt_by="row.text", how="left_anti"
    ).select("row.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table and assign each document to a near-duplicate group at 85% similarity."""
    return find_near_duplicates(
        spark.read.parquet(f"{data_dir}/documents.parquet"), threshold_pct=85
    )
