"""Compare sequences within and between assemblies: duplicate contigs, version changes, and near-duplicate genomes.

Contigs are compared by fingerprints and genomes by k-mer sketches (k = 21). Both are built from sequence
tiles and pre-aggregated, so full sequences are never materialised or used as join keys.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    left,
    length,
    lit,
    min_by,
    pmod,
    reduce,
    regexp_extract,
    sequence,
    size,
    spark_partition_id,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from contigrade.functions.graph import connected_components
from contigrade.functions.skew import salted_join, salted_lookup
from contigrade.functions.text import count_letters, reverse_complement
from contigrade.scratch import checkpoint_dataframe
from contigrade.settings import MIN_CONTIG_BP
from contigrade.sources.fasta import TILE_BP, split_into_tiles
from contigrade.sources.store import read_table

KMER_BP = 21
# Number of bins for estimating distinct k-mer counts; gives a standard error of 0.8%.
CARDINALITY_BINS = 16_384
# Number of bins for estimating similarity; gives a standard error of 0.016. Two sketches are a candidate pair if all
# bins of any LSH band match, which holds for 99.8% of pairs with similarity 0.5 and 0.2% of pairs with similarity 0.1.
SKETCH_BINS = 1000
BINS_PER_BAND = 5
# Target number of sketches per panel (a block of sketches that is compared with another block in one step).
PANEL_SIZE = 256
# Maximum number of sketches merged at once.
MERGE_FAN_IN = 16


def fingerprint_contigs(fasta_lines: DataFrame) -> DataFrame:
    """Fingerprint every upper-cased contig by its length and a 128-bit hash.

    ``sequence`` matches for identical sequences; ``either_strand`` also matches for reverse complements. Each tile
    is split where a tile counted from the contig's other end would start. Chunk boundaries are then the
    same in both directions, so both strands can be hashed per chunk and the hashes combined in any order.
    """
    split_offset = (col("contig_bp") % TILE_BP).cast("int")
    tile_offset = col("tile_no") * TILE_BP
    tile_chunks = array(
        struct(tile_offset.alias("offset"), left("bases", split_offset).alias("chunk")),
        struct(
            (tile_offset + split_offset).alias("offset"),
            substr("bases", split_offset + 1).alias("chunk"),
        ),
    )
    chunks = (
        split_into_tiles(fasta_lines)
        .select(
            "acc", "record_no", col("contig_bp").alias("length_bp"), inline(tile_chunks)
        )
        .where(col("chunk") != "")
        .withColumns(
            {
                "reverse_offset": col("length_bp") - col("offset") - length("chunk"),
                "reverse_chunk": reverse_complement(col("chunk")),
            }
        )
    )
    strand_fingerprints = [
        array(
            col("length_bp"),
            *[bit_xor(xxhash64(lit(seed), offset, chunk)) for seed in (1, 2)],
        ).alias(name)
        for name, offset, chunk in (
            ("sequence", "offset", "chunk"),
            ("reverse", "reverse_offset", "reverse_chunk"),
        )
    ]
    return (
        chunks.groupBy("acc", "record_no", "length_bp")
        .agg(
            *strand_fingerprints,
            F.sum(count_letters(col("chunk"), "N")).alias("n_bases"),
        )
        .withColumn("either_strand", least("sequence", "reverse"))
        .drop("reverse")
    )


def build_kmer_sketches(
    fasta_lines: DataFrame,
    num_bins: int,
    summary_fn: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Build a MinHash sketch of each accession's canonical 21-mers, skipping those with ambiguous bases.

    Each k-mer hashes to one of ``num_bins`` bins and a value below 1. ``minima`` holds the minimum of each bin
    (1 if empty), and ``total_words`` counts all k-mer occurrences. Sketches merge element-wise, so k-mers are
    never exploded into rows: each task sketches its tiles in NumPy, and Spark merges the partial sketches.

    A sketch can be larger than a small genome. If only a statistic of the minima is needed, pass ``summary_fn`` to
    compute it: ``summary`` is then returned instead of ``minima``, and a small genome's sketch is never shuffled.
    """
    base_codes = np.full(256, 4, "uint8")
    base_codes[list(b"ACGT")] = range(4)

    def pack_kmers(codes: np.ndarray) -> np.ndarray:
        """Pack every 21 consecutive two-bit codes into one integer, as seven triplets."""
        triplets = (codes[:-2] << 4 | codes[1:-1] << 2 | codes[2:]).astype("uint64")
        kmers = np.zeros(len(codes) - KMER_BP + 1, "uint64")
        for start in range(0, KMER_BP, 3):
            kmers <<= 6
            kmers |= triplets[start : start + len(kmers)]
        return kmers

    def hash_kmers(bases: str) -> np.ndarray:
        codes = base_codes[np.frombuffer(bases.encode("ascii", "replace"), "uint8")]
        ambiguous_cumsum = np.append(0, np.cumsum(codes == 4))
        forward = pack_kmers(codes & 3)
        reverse = pack_kmers(~codes[::-1] & 3)[::-1]
        hashes = np.minimum(forward, reverse)[
            ambiguous_cumsum[KMER_BP:] == ambiguous_cumsum[:-KMER_BP]
        ]
        # Apply the SplitMix64 mixing function so that similar k-mers hash uniformly.
        hashes += 0x9E3779B97F4A7C15
        hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
        hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
        return hashes ^ hashes >> 31

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = (tile for batch in batches for tile in zip(*batch.to_pydict().values()))
        for (acc, is_whole), acc_tiles in itertools.groupby(
            tiles, key=lambda tile: tile[:2]
        ):
            total_kmers = 0
            minima = np.ones(num_bins, "float32")
            for *_, bases in acc_tiles:
                hashes = hash_kmers(bases)
                total_kmers += len(hashes)
                np.minimum.at(
                    minima,
                    (hashes % num_bins).astype("int64"),
                    (hashes / 2.0**64).astype("float32"),
                )
            yield pa.record_batch(
                dict(
                    acc=[acc],
                    is_whole=[is_whole],
                    total_words=[total_kmers],
                    minima=[minima],
                )
            )

    def finalise_sketch() -> Column:
        return summary_fn(col("minima")) if summary_fn else col("minima")

    sketches = (
        split_into_tiles(fasta_lines, overlap_bp=KMER_BP - 1, mark_whole=True)
        .where(col("contig_bp") - col("tile_no") * TILE_BP >= KMER_BP)
        .select("acc", "is_whole", "bases")
        .sortWithinPartitions("acc")
        .mapInArrow(
            sketch_partition,
            "acc string, is_whole boolean, total_words long, minima array<float>",
        )
        .where(col("total_words") > 0)
        .withColumn("finished", when(col("is_whole"), finalise_sketch()))
        .withColumn("minima", when(~col("is_whole"), col("minima")))
        .withColumn("branch", spark_partition_id())
    )
    # A very large genome has a partial sketch in every partition, so merge them with a tree aggregation.
    partial_sketches = col("partial")
    remaining = F.slice(partial_sketches, 2, size(partial_sketches))
    merged = reduce(
        remaining,
        get(partial_sketches, 0),
        lambda a, b: zip_with(a, b, lambda x, y: least(x, y)),
    )
    branches = int(fasta_lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while branches:
        branches = (branches - 1) // MERGE_FAN_IN
        parent_branch = floor(col("branch") / MERGE_FAN_IN) if branches else lit(0)
        sketches = (
            sketches.withColumn("branch", parent_branch)
            .groupBy("acc", "branch")
            .agg(
                F.sum("total_words").alias("total_words"),
                first("finished", ignorenulls=True).alias("finished"),
                collect_list("minima").alias("partial"),
            )
            .select("acc", "branch", "total_words", "finished", merged.alias("minima"))
        )
    result = coalesce("finished", finalise_sketch()).alias(
        "summary" if summary_fn else "minima"
    )
    return sketches.select("acc", "total_words", result)


def duplicate_contigs(
    spark: SparkSession, data_dir: str, min_contig_bp: int = MIN_CONTIG_BP
) -> DataFrame:
    """Find the contigs whose sequence occurs more than once, in any assembly and on either strand."""
    contigs = checkpoint_dataframe(
        fingerprint_contigs(read_table(spark, data_dir, "fasta_lines"))
        .where(col("length_bp") >= min_contig_bp)
        .select("acc", "record_no", "length_bp", "either_strand")
    )
    groups = (
        contigs.groupBy("either_strand", "acc")
        .agg(count("*").alias("copies"), F.min("record_no").alias("record_no"))
        .groupBy("either_strand")
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("assemblies"),
            F.min("acc").alias("first_acc"),
            min_by("record_no", "acc").alias("first_record_no"),
        )
        .where(col("copies") > 1)
    )
    return salted_lookup(
        contigs, groups, ["either_strand"], salt_by=struct("acc", "record_no")
    ).drop("either_strand")


def assembly_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sequences kept, added and removed between consecutive versions of each assembly."""
    versioned_acc_pattern = r"(?s)\A(.*)\.(\d{1,9})\z"
    fasta_lines = read_table(spark, data_dir, "fasta_lines")
    sequences = checkpoint_dataframe(
        fingerprint_contigs(fasta_lines)
        .groupBy("acc", "sequence")
        .agg(F.sum("length_bp").alias("length_bp"))
        .withColumns(
            {
                "stem": regexp_extract("acc", versioned_acc_pattern, 1),
                "version": regexp_extract("acc", versioned_acc_pattern, 2).try_cast(
                    "int"
                ),
            }
        )
    ).where(col("version").isNotNull())

    # In both windows, a partition holds at most one row per version of a single assembly.
    sequence_window = Window.partitionBy("stem", "sequence").orderBy("version", "acc")
    retained_counts = (
        sequences.withColumn("previous_acc", lag("acc").over(sequence_window))
        .groupBy("acc", "previous_acc")
        .agg(count("*").alias("kept"))
    )
    version_window = Window.partitionBy("stem").orderBy("version", "acc")
    return (
        sequences.groupBy("stem", "version", "acc")
        .agg(count("*").alias("sequences"), F.sum("length_bp").alias("length_bp"))
        .withColumns(
            {
                f"previous_{name}": lag(name).over(version_window)
                for name in ("acc", "sequences", "length_bp")
            }
        )
        .where(col("previous_acc").isNotNull())
        .join(retained_counts, ["acc", "previous_acc"], "left")
        .fillna({"kept": 0})
        .select(
            "acc",
            "previous_acc",
            "kept",
            (col("sequences") - col("kept")).alias("added"),
            (col("previous_sequences") - col("kept")).alias("removed"),
            (col("length_bp") - col("previous_length_bp")).alias("length_change_bp"),
        )
    )


def redundant_assembly_groups(
    spark: SparkSession, data_dir: str, min_known_bp: int = MIN_CONTIG_BP
) -> DataFrame:
    """Group the accessions that share identical contigs, directly or transitively.

    Only one member of each group needs to be assessed. Contigs that are mostly N are not evidence of relatedness.
    """
    fasta_lines = read_table(spark, data_dir, "fasta_lines")
    fingerprints = checkpoint_dataframe(
        fingerprint_contigs(fasta_lines)
        .where(col("length_bp") - col("n_bases") >= min_known_bp)
        .select("acc", "either_strand")
    )
    # Link all accessions that share a contig to the smallest one, which connects them without enumerating all pairs.
    representatives = (
        fingerprints.groupBy("either_strand")
        .agg(F.min("acc").alias("other"), F.max("acc").alias("last_holder"))
        .where(col("other") != col("last_holder"))
        .drop("last_holder")
    )
    edges = salted_lookup(
        fingerprints, representatives, ["either_strand"], salt_by="acc"
    )
    components = connected_components(
        edges.select(col("acc").alias("node"), "other")
    ).toDF("acc", "group_acc")

    group_sizes = components.groupBy("group_acc").agg(
        (count("*") + 1).alias("group_size")
    )
    members = (
        fasta_lines.select("acc")
        .distinct()
        .join(components, "acc", "left")
        .withColumn("group_acc", coalesce("group_acc", "acc"))
    )
    return salted_lookup(
        members, group_sizes, ["group_acc"], salt_by="acc", how="left"
    ).select("acc", "group_acc", coalesce("group_size", lit(1)).alias("group_size"))


def sequence_redundancy_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the repetitive fraction of each assembly from its number of distinct 21-mers.

    The more distinct k-mers hash to a bin, the lower its minimum. The number of non-empty bins divided by the mean
    minimum is the maximum-likelihood estimate of the cardinality.
    """

    def estimate_cardinality(minima: Column) -> Column:
        non_empty_bins = size(array_remove(minima, lit(1).cast("float")))
        mean_minimum = (
            reduce(minima, lit(0.0), lambda total, minimum: total + minimum)
            / CARDINALITY_BINS
        )
        return F.round(non_empty_bins / mean_minimum).cast("long")

    sketches = build_kmer_sketches(
        read_table(spark, data_dir, "fasta_lines"),
        CARDINALITY_BINS,
        estimate_cardinality,
    )
    return sketches.select(
        "acc",
        "total_words",
        greatest(least("summary", "total_words"), lit(1)).alias("distinct_words"),
    ).withColumn("redundancy", 1 - col("distinct_words") / col("total_words"))


def similar_assemblies(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.5
) -> DataFrame:
    """Find pairs of nearly identical assemblies, such as strains or resubmissions.

    Similarity is the Jaccard index of two assemblies' 21-mer sets, estimated by one-permutation
    MinHash (Li, Owen and Zhang, 2012). Sketches that match in a band share an LSH bucket and are candidate pairs.
    Strains of one species share most of their buckets, so a self-join on bucket would emit each pair
    hundreds of times. Instead, sketches are grouped into blocks of bounded size (panels), only panels are joined,
    and each pair of panels is compared once, as two matrices.
    """

    def compare_panels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (pair for batch in batches for pair in batch.itertuples()):
            other_minima = np.stack(pair.other_sketches)
            matches = []
            for acc, minima in zip(pair.accs, pair.sketches):
                # Ignore bins that are empty in both sketches to avoid biasing the estimate for tiny genomes.
                non_empty = np.minimum(other_minima, minima) < 1
                similarities = (non_empty & (other_minima == minima)).sum(
                    axis=1
                ) / non_empty.sum(axis=1)
                is_match = (similarities >= min_similarity) & (
                    (pair.other_accs > acc) | (not pair.same_panel)
                )
                matches += zip(
                    itertools.repeat(acc),
                    pair.other_accs[is_match],
                    similarities[is_match],
                )
            if matches:
                yield pd.DataFrame(matches, columns=["acc", "other_acc", "similarity"])

    sketches = checkpoint_dataframe(
        build_kmer_sketches(read_table(spark, data_dir, "fasta_lines"), SKETCH_BINS)
    )

    band_starts = sequence(lit(1), size("minima"), lit(BINS_PER_BAND))
    band = F.slice("minima", col("first_bin"), BINS_PER_BAND)
    acc_buckets = (
        sketches.withColumn("first_bin", explode(band_starts))
        .where(array_min(band) < 1)
        .select("acc", xxhash64("first_bin", band).alias("bucket"))
    )
    shared_buckets = (
        acc_buckets.groupBy("bucket")
        .agg(F.min("acc").alias("leader"), count("*").alias("members"))
        .where(col("members") > 1)
        .drop("members")
    )
    candidates = checkpoint_dataframe(
        salted_lookup(acc_buckets, shared_buckets, ["bucket"], salt_by="acc")
    )

    # Group assemblies by the smallest accession they share a bucket with, and split large groups into several panels.
    acc_groups = candidates.groupBy("acc").agg(F.min("leader").alias("leader"))
    panel_counts = acc_groups.groupBy("leader").agg(
        ceil(count("*") / PANEL_SIZE).alias("panels")
    )
    panel_id = xxhash64("leader", pmod(xxhash64("acc"), col("panels")))
    panel_assignments = checkpoint_dataframe(
        salted_lookup(acc_groups, panel_counts, ["leader"], salt_by="acc").select(
            "acc", panel_id.alias("panel")
        )
    )

    panel_buckets = (
        candidates.join(panel_assignments, "acc").select("bucket", "panel").distinct()
    )
    other_buckets = panel_buckets.withColumnRenamed("panel", "other_panel")
    panel_pairs = (
        salted_join(
            panel_buckets,
            other_buckets,
            ["bucket"],
            salt_by="panel",
            rows_per_salt=PANEL_SIZE,
        )
        .where(col("panel") <= col("other_panel"))
        .select("panel", "other_panel")
        .distinct()
    )
    panels = (
        sketches.join(panel_assignments, "acc")
        .groupBy("panel")
        .agg(collect_list(struct("acc", "minima")).alias("members"))
        .select(
            "panel",
            col("members.acc").alias("accs"),
            col("members.minima").alias("sketches"),
        )
        .hint("merge")
    )
    return (
        panel_pairs.join(panels, "panel")
        .join(panels.toDF("other_panel", "other_accs", "other_sketches"), "other_panel")
        .withColumn("same_panel", col("panel") == col("other_panel"))
        .mapInPandas(compare_panels, "acc string, other_acc string, similarity double")
        .select(
            least("acc", "other_acc").alias("acc_a"),
            greatest("acc", "other_acc").alias("acc_b"),
            "similarity",
        )
    )
