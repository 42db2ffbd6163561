"""Parse FASTA lines into records, gaps and sequence tiles, and ingest FASTA files.

``fasta_lines`` has one row per line (``acc``, ``line_no``, ``line_text``) in no particular order. A
line starting with ``>`` is a header and starts a record; text before the first header is record 0. A
contig is a record with at least one base.

A genome or chromosome is never collected into a single row or window. Processing uses bounded units:

- a *block* is a fixed range of line numbers in one file;
- a *run* is a group of consecutive lines from one block and record, as encountered by a task;
- a *part* is the portion of one record that falls in one block;
- a *tile* is a fixed range of positions in one contig.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lead,
    length,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from contigrade.functions.skew import BLOCK_LINES
from contigrade.functions.text import WHITESPACE_CHARS
from contigrade.metering import track_cpu_time
from contigrade.scratch import new_work_dir, scratch_scope
from contigrade.sources.genome_scan import scan_genome_files

TILE_BP = 10_000
# Number of adjacent tiles, and adjacent contigs, kept in the same partition.
NEIGHBOURS = 128
# Captures the sequence id and description from a header.
HEADER_PATTERN = r"(?s)\A>([^ \t]*)[ \t\r\n]*(.*)"
# Captures the accession from a FASTA file path.
FASTA_FILE_PATTERN = r"([^/]+)\.(?:fna|fasta|fa)(?:\.gz)?\z"

RUN_SCHEMA = "acc string not null, block long not null, line_no long, header string"
BASE_COUNTS = ("gc_bases", "at_bases", "n_bases", "masked_bases")


def fold_runs(lines: pa.RecordBatch) -> tuple[dict[str, pa.Array], pa.Array]:
    """Merge each run of consecutive lines into one row, returning the ``RUN_SCHEMA`` columns and concatenated bases.

    A run has a ``header`` only on its first line, if at all, and never crosses a ``block`` boundary. Input in
    file order yields about one row per contig; any other order gives the same results with more intermediate rows.
    """
    acc = lines["acc"]
    line_no = lines["line_no"].to_numpy()
    text = pc.ascii_trim(lines["line_text"], WHITESPACE_CHARS)
    is_header = pc.starts_with(text, ">").to_numpy(zero_copy_only=False)
    block = line_no // BLOCK_LINES

    same_acc = pc.equal(acc[1:], acc[:-1]).to_numpy(zero_copy_only=False)
    is_consecutive = same_acc & (np.diff(block) == 0) & (np.diff(line_no) == 1)
    run_starts = np.flatnonzero(is_header | ~np.append(False, is_consecutive))
    run_lines = pa.ListArray.from_arrays(
        np.append(run_starts, len(lines)), pc.if_else(is_header, "", text)
    )
    header = pc.if_else(is_header[run_starts], text.take(run_starts), None)
    runs = {
        "acc": acc.take(run_starts),
        "block": block[run_starts],
        "line_no": line_no[run_starts],
        "header": header,
    }
    return runs, pc.binary_join(run_lines, "")


def _aggregate_line_runs(
    fasta_lines: DataFrame, map_bases: Callable[[pa.Array], list], extra_schema: str
) -> DataFrame:
    """Merge lines into runs before any shuffle. ``map_bases`` derives the ``extra_schema`` columns from their bases."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for runs, bases in map(fold_runs, batches):
            yield pa.record_batch([*runs.values(), *map_bases(bases)], column_names)

    schema = f"{RUN_SCHEMA}, {extra_schema}"
    column_names = [field.split()[0] for field in schema.split(", ")]
    return fasta_lines.select(
        "acc", col("line_no").cast("long"), "line_text"
    ).mapInArrow(track_cpu_time(aggregate_batches), schema)


def add_block_offsets(runs: DataFrame) -> DataFrame:
    """Add each run's cumulative header count (``place``) and base offset within its block."""
    block_window = Window.partitionBy("acc", "block").orderBy("line_no")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return runs.withColumns(
        {
            "place": count("header").over(cumulative_window),
            "block_bp_before": F.sum("length_bp").over(cumulative_window)
            - col("length_bp"),
            "ends_block": lead("line_no").over(block_window).isNull(),
        }
    )


def aggregate_record_parts(
    runs_with_offsets: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate runs into one part per record and block, and compute each part's position in its file.

    Each part gets its ``record_no``, its record's ``header`` and ``contig_bp``, and the ``shift`` that converts
    block coordinates to contig coordinates.
    """
    # The last part of a block holds the block's header count. Only these parts enter the file-wide window;
    # the count of preceding headers is then propagated to the other parts of each block.
    block_end_window = Window.partitionBy(
        "acc", when(~col("ends_block"), col("block"))
    ).orderBy("block")
    headers_before = when(
        col("ends_block"), F.sum("place").over(block_end_window) - col("place")
    )
    block_window = Window.partitionBy("acc", "block")

    record_window = Window.partitionBy("acc", "record_no").orderBy("block")
    full_record_window = record_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        runs_with_offsets.groupBy("acc", "block", "place")
        .agg(
            F.min("line_no").alias("line_no"),
            F.max("header").alias("header"),
            F.sum("length_bp").alias("length_bp"),
            F.min("block_bp_before").alias("start_in_block"),
            bool_or("ends_block").alias("ends_block"),
            *aggregates,
        )
        .withColumn("headers_before", headers_before)
        .withColumn(
            "record_no", F.max("headers_before").over(block_window) + col("place")
        )
        .withColumns(
            {
                "header": F.max("header").over(full_record_window),
                "contig_bp": F.sum("length_bp").over(full_record_window),
                "shift": F.sum("length_bp").over(record_window)
                - col("length_bp")
                - col("start_in_block"),
            }
        )
    )


def compute_part_stats(fasta_lines: DataFrame) -> DataFrame:
    """Compute base counts and gaps for each record part in a single scan, without shuffling sequence data.

    ``gap_opens`` and ``gap_closes`` hold the zero-based, half-open contig coordinates of each interval of Ns in
    the part. Adjacent intervals form a single gap. They are already merged within a part; ``continues_gap``
    indicates that the part's first gap started in an earlier part.
    """

    # Spark's string functions take four times as long as byte comparisons to compute these counts.
    def compute_run_stats(bases: pa.Array) -> list:
        lengths = pc.utf8_length(bases).to_numpy()
        # A separator after each run stops gaps from merging across runs. Each character is encoded as one byte.
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(bases)], bases), "\n")[
            0
        ].as_py()
        codes = np.frombuffer(f"{joined}\n".encode("ascii", "replace"), "uint8")
        bounds = np.append(0, np.cumsum(lengths + 1))

        a, c, g, t, n = ((codes | 0x20) == letter for letter in b"acgtn")
        is_masked = (codes >= ord("a")) & (codes <= ord("z"))
        counts = [
            np.add.reduceat(matches, bounds[:-1], dtype="int32")
            for matches in (g | c, a | t, n, is_masked)
        ]

        # Even-indexed edges are gap starts and odd-indexed edges are gap ends.
        edges = np.flatnonzero(np.diff(n, prepend=False))
        run_positions = edges - bounds[np.searchsorted(bounds, edges, side="right") - 1]
        list_offsets = np.searchsorted(edges[::2], bounds)
        return [
            lengths,
            *counts,
            *[
                pa.ListArray.from_arrays(list_offsets, run_positions[side::2])
                for side in (0, 1)
            ],
        ]

    def shift_positions(positions_col: str, offset_col: str) -> Column:
        return transform(positions_col, lambda position: position + col(offset_col))

    count_fields = ", ".join(f"{name} int" for name in ("length_bp", *BASE_COUNTS))
    runs = _aggregate_line_runs(
        fasta_lines,
        compute_run_stats,
        f"{count_fields}, gap_opens array<long>, gap_closes array<long>",
    )
    gap_starts = flatten(collect_list(shift_positions("gap_opens", "block_bp_before")))
    gap_ends = flatten(collect_list(shift_positions("gap_closes", "block_bp_before")))
    prior_window = (
        Window.partitionBy("acc", "record_no")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_gap_end = F.max(array_max("gap_closes")).over(prior_window)
    return (
        aggregate_record_parts(
            add_block_offsets(runs),
            *[F.sum(name).alias(name) for name in BASE_COUNTS],
            array_except(gap_starts, gap_ends).alias("gap_opens"),
            array_except(gap_ends, gap_starts).alias("gap_closes"),
        )
        .withColumns(
            {
                name: shift_positions(name, "shift")
                for name in ("gap_opens", "gap_closes")
            }
        )
        .withColumn("continues_gap", array_min("gap_opens") == previous_gap_end)
    )


def parse_fasta_records(fasta_lines: DataFrame) -> DataFrame:
    """Return one row per FASTA record, including empty records.

    Columns: ``acc``, ``record_no``, ``line_no`` (first line), ``header``, ``seq_id``, ``description``,
    ``length_bp``, ``gc_bases``, ``at_bases``, ``n_bases``, ``masked_bases`` and ``gaps`` (number of N intervals).
    """
    return (
        compute_part_stats(fasta_lines)
        .groupBy("acc", "record_no", "header")
        .agg(
            F.min("line_no").alias("line_no"),
            regexp_extract("header", HEADER_PATTERN, 1).alias("seq_id"),
            regexp_extract("header", HEADER_PATTERN, 2).alias("description"),
            *[F.sum(name).alias(name) for name in ("length_bp", *BASE_COUNTS)],
            (F.sum(size("gap_opens")) - count_if("continues_gap")).alias("gaps"),
        )
    )


def locate_gaps(parts: DataFrame) -> DataFrame:
    """Return one row per gap (maximal interval of Ns) in the output of :func:`compute_part_stats`.

    Columns: ``acc``, ``record_no``, ``seq_id``, ``contig_bp``, ``gap_end`` and ``gap_bp``. A gap that spans
    multiple parts is emitted for the last one, with its start position looked up from the earlier parts.
    """
    record_window = Window.partitionBy("acc", "record_no").orderBy("block")
    new_starts = array_except(
        "gap_opens", array(when(col("continues_gap"), array_min("gap_opens")))
    )
    previous_start = F.max(array_max(new_starts)).over(
        record_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = arrays_zip(
        sort_array("gap_opens").alias("open"), sort_array("gap_closes").alias("close")
    )

    is_first = col("gap_no") == 0
    is_last = col("gap_no") == col("gaps") - 1
    gap_start = when(is_first & col("continues_gap"), col("earlier_open")).otherwise(
        col("gap.open")
    )
    return (
        parts.filter(size("gap_opens") > 0)
        .withColumns(
            {
                "seq_id": regexp_extract("header", HEADER_PATTERN, 1),
                "gaps": size("gap_opens"),
                "earlier_open": previous_start,
                "is_continued": lead("continues_gap")
                .over(record_window)
                .eqNullSafe(True),
            }
        )
        .select("*", posexplode(gaps).alias("gap_no", "gap"))
        .filter(~(is_last & col("is_continued")))
        .select(
            "acc",
            "record_no",
            "seq_id",
            "contig_bp",
            col("gap.close").alias("gap_end"),
            (col("gap.close") - gap_start).alias("gap_bp"),
        )
    )


def named_contigs(records: DataFrame) -> DataFrame:
    """Map each annotation ``seqid`` to the first contig with that id in its accession."""
    return (
        records.filter(col("length_bp") > 0)
        .groupBy("acc", col("seq_id").alias("seqid"))
        .agg(
            F.min("record_no").alias("record_no"),
            min_by("length_bp", "record_no").alias("contig_bp"),
        )
    )


def _build_sliced_runs(fasta_lines: DataFrame) -> DataFrame:
    """Return runs with their block offsets and their uppercase bases split into ``slices`` of at most ``TILE_BP``."""

    def split_into_slices(bases: pa.Array) -> list:
        sequences = pc.ascii_upper(bases).to_numpy(zero_copy_only=False)
        slices = [
            [seq[start : start + TILE_BP] for start in range(0, len(seq), TILE_BP)]
            for seq in sequences
        ]
        return [pa.array(slices, pa.list_(pa.string()))]

    # Compute lengths after the shuffle so all consumers of the runs reuse the same exchange and input scan.
    length_bp = (size("slices") - 1) * TILE_BP + length(
        try_element_at("slices", lit(-1))
    )
    return add_block_offsets(
        _aggregate_line_runs(fasta_lines, split_into_slices, "slices array<string>")
        .repartition(
            int(fasta_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "acc",
            "block",
        )
        .withColumn("length_bp", zeroifnull(length_bp))
    )


def split_into_tiles(
    fasta_lines: DataFrame, overlap_bp: int = 0, mark_whole: bool = False
) -> DataFrame:
    """Split each contig into uppercase tiles, independent of the file's line wrapping.

    Columns: ``acc``, ``record_no``, ``tile_no``, ``contig_bp`` and ``bases``. A tile starts at offset
    ``tile_no * TILE_BP`` and overlaps the next by ``overlap_bp`` bases. Each partition holds long regions from
    only a few genomes, so map-side aggregation per genome greatly reduces the data to shuffle.

    With ``mark_whole``, a genome no longer than one such region stays in one partition and is flagged ``is_whole``.
    """
    runs = _build_sliced_runs(fasta_lines)
    # A block's index has one entry per part, so at most one per line of the block. Use a sort-merge join because
    # the total index size grows with the data and the runs are already partitioned by the join key.
    block_index = (
        aggregate_record_parts(runs)
        .groupBy("acc", "block")
        .agg(
            sort_array(
                collect_list(struct("place", "record_no", "contig_bp", "shift"))
            ).alias("parts"),
            F.min("place").alias("first_place"),
            F.sum("length_bp").alias("block_bp"),
        )
    )
    flag_cols = ["is_whole"] * mark_whole
    if mark_whole:
        genome_bp = F.sum("block_bp").over(Window.partitionBy("acc"))
        block_index = block_index.withColumn(
            "is_whole", genome_bp <= NEIGHBOURS * TILE_BP
        )

    offset = col("offset")
    overlapping_tiles = sequence(
        floor(greatest(offset - overlap_bp, lit(0)) / TILE_BP),
        floor((offset + length("bases") - 1) / TILE_BP),
    )
    tile_start = col("tile_no") * TILE_BP - offset
    skip_bp = greatest(tile_start, lit(0))
    fragment = substr(
        "bases",
        (skip_bp + 1).cast("int"),
        (tile_start + TILE_BP + overlap_bp - skip_bp).cast("int"),
    )
    fragments = (
        runs.join(block_index.hint("merge"), ["acc", "block"])
        .withColumn(
            "part", get("parts", (col("place") - col("first_place")).cast("int"))
        )
        .select(
            "acc",
            *flag_cols,
            "block_bp_before",
            "part.*",
            posexplode_outer("slices").alias("slice_no", "bases"),
        )
        .filter(col("bases").isNotNull())
        .withColumn(
            "offset", col("shift") + col("block_bp_before") + col("slice_no") * TILE_BP
        )
        .withColumn("tile_no", explode(overlapping_tiles))
        .withColumn("piece", struct("offset", fragment.alias("bases")))
        .select("acc", *flag_cols, "record_no", "tile_no", "contig_bp", "piece")
    )

    region_key = xxhash64(
        floor(col("record_no") / NEIGHBOURS), floor(col("tile_no") / NEIGHBOURS)
    )
    return (
        fragments.withColumn(
            "vicinity", when(~col("is_whole"), region_key) if mark_whole else region_key
        )
        .repartition("acc", "vicinity")
        .groupBy("acc", "record_no", "tile_no", "vicinity", *flag_cols)
        .agg(
            F.max("contig_bp").alias("contig_bp"),
            array_join(sort_array(collect_list("piece"))["bases"], "").alias("bases"),
        )
        .drop("vicinity")
    )


def ingest_fasta(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    acc_pattern: str = FASTA_FILE_PATTERN,
) -> DataFrame:
    """Read the plain and gzipped FASTA files under ``source_dir`` into a table of contigs.

    Writes ``contigs`` (lengths and base counts) and ``warnings``, which lists each skipped file.
    """
    output_dir = output_dir or new_work_dir(spark, "fasta_ingest")
    with scratch_scope(spark):
        scan = scan_genome_files(spark, source_dir, FASTA_FILE_PATTERN, acc_pattern)
        scan.warnings.write.text(f"{output_dir}/warnings")
        (
            parse_fasta_records(scan.lines())
            .filter(col("length_bp") > 0)
            .select(
                "acc", "record_no", "seq_id", "description", "length_bp", *BASE_COUNTS
            )
            .write.parquet(f"{output_dir}/contigs")
        )
    return spark.read.parquet(f"{output_dir}/contigs")
