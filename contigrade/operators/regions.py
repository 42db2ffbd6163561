"""Extract BED regions or gene flanks from genomes and write them as FASTA.

A region may span a whole chromosome, so it is fetched, reverse-complemented and line-wrapped in chunks. Running sums
give each chunk its output line number. Bases are read through the sequence index to avoid shuffling genomes.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    format_string,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    when,
)

from contigrade.functions.layout import decode_path_name, encode_path_name
from contigrade.functions.skew import BLOCK_LINES, running_aggregate, salted_lookup
from contigrade.functions.text import count_letters, reverse_complement, trim_whitespace
from contigrade.scratch import checkpoint_as_parquet, checkpoint_dataframe, new_work_dir
from contigrade.sources.files import read_text_files, write_text_files
from contigrade.sources.gff import deduplicate_features_by_id
from contigrade.sources.sequence_index import SequenceIndex, as_index, open_genomes
from contigrade.sources.store import DataFolder

# Bases per output FASTA line, and lines per region chunk.
LINE_BP = 60
CHUNK_LINES = 1024
FLANK_BP = 300
# BED lines to skip: blank lines, comments and genome browser settings.
BED_SKIP_LINE_PATTERN = r"\A(?:\z|#|(?:track|browser)(?: |\z))"
REGION_KEYS = ["acc", "region_no"]


class RegionSequences(NamedTuple):
    """Result of :func:`fetch_region_sequences`: clipped ``regions`` and their sequence chunks (``pieces``)."""

    regions: DataFrame
    pieces: DataFrame


def parse_bed(bed_lines: DataFrame) -> DataFrame:
    """Parse ``acc``, ``line_no`` and ``line_text`` rows into regions, recording any validation error in ``flaw``.

    BED intervals are 0-based and half-open, so ``start`` is incremented by one. Of the optional fields, only
    ``name`` and ``strand`` are used.
    """
    split_line = split(trim_whitespace(col("line_text")), "\t")
    fields = [get(split_line, index) for index in range(6)]
    start, end = (
        when(field.rlike(r"\A\d{1,12}\z"), field.try_cast("long"))
        for field in fields[1:3]
    )
    validation_error = (
        when(size(split_line) < 3, "fewer than three fields")
        .when(start.isNull() | end.isNull(), "start or end is no position")
        .when(start >= end, "end is not after the start")
        .when(~fields[5].isin("+", "-", "."), "unknown strand")
    )
    return bed_lines.filter(
        ~trim_whitespace(col("line_text")).rlike(BED_SKIP_LINE_PATTERN)
    ).select(
        "acc",
        col("line_no").alias("region_no"),
        when(~fields[3].isin("", "."), fields[3]).alias("name"),
        fields[0].alias("seqid"),
        (start + 1).alias("start"),
        end.alias("end"),
        fields[5].alias("strand"),
        validation_error.alias("flaw"),
    )


def fetch_region_sequences(
    genomes: DataFrame | SequenceIndex, regions: DataFrame
) -> RegionSequences:
    """Fetch the uppercase sequence of each region on its ``strand``, treating any value other than ``-`` as ``+``.

    Each input region has an ``acc``, a ``region_no`` unique within that accession, a ``seqid``, and 1-based inclusive
    ``start`` and ``end``. Adds ``length_bp`` and an ``outcome``: ``whole``, ``clipped`` to the contig, ``outside`` it
    or ``unknown_contig``. The last two have null coordinates and no chunks. Other columns are preserved.
    Each chunk has its region's ``acc`` and ``region_no``, a 0-based ``piece_no``, and ``bases``.
    """
    regions = checkpoint_dataframe(regions)
    index = as_index(genomes).covering(regions.select("acc").distinct())

    start, end, length, contig_bp = map(col, ["start", "end", "length_bp", "contig_bp"])
    clipped_start = greatest(start, lit(1))
    clipped_end = least(end, contig_bp)
    has_bases = contig_bp.isNotNull() & (clipped_start <= clipped_end)
    clipped_cols = {
        "start": when(has_bases, clipped_start),
        "end": when(has_bases, clipped_end),
        "strand": when(col("strand") == "-", "-").otherwise("+"),
        "length_bp": when(has_bases, clipped_end - clipped_start + 1).otherwise(0),
        "outcome": when(contig_bp.isNull(), "unknown_contig")
        .when(~has_bases, "outside")
        .when((start < 1) | (end > contig_bp), "clipped")
        .otherwise("whole"),
    }
    regions_with_contigs = salted_lookup(
        regions, index.contigs(), ["acc", "seqid"], salt_by="region_no", how="left"
    )
    clipped_regions = checkpoint_dataframe(
        regions_with_contigs.withColumns(clipped_cols).drop("contig_bp")
    )

    # Minus-strand chunks are numbered from the region's end, so each can be reverse-complemented independently.
    chunk_bp = LINE_BP * CHUNK_LINES
    is_minus = col("strand") == "-"
    start_offset = col("piece_no") * chunk_bp
    end_offset = least((col("piece_no") + 1) * chunk_bp, length)
    chunk_intervals = (
        clipped_regions.filter(length > 0)
        .withColumn(
            "piece_no", explode(sequence(lit(0), floor((length - 1) / chunk_bp)))
        )
        .select(
            *REGION_KEYS,
            "piece_no",
            "seqid",
            "strand",
            when(is_minus, end - end_offset + 1)
            .otherwise(start + start_offset)
            .alias("start"),
            when(is_minus, end - start_offset)
            .otherwise(start + end_offset - 1)
            .alias("end"),
        )
    )
    bases = when(is_minus, reverse_complement(col("bases"))).otherwise(col("bases"))
    return RegionSequences(
        clipped_regions,
        index.fetch(chunk_intervals).select(
            *REGION_KEYS, "piece_no", bases.alias("bases")
        ),
    )


def write_region_fasta(sequences: RegionSequences, output_dir: str) -> None:
    """Write ``<accession>.fasta`` files with one record per non-empty region, ordered by ``region_no``.

    Each header is the region's ``name``, if any, followed by its coordinates, e.g. ``>promoter chr1:101-400(-)``.
    An accession whose regions are all empty gets an empty file.
    """
    has_bases = col("length_bp") > 0
    record_line_count = when(has_bases, 1 + ceil(col("length_bp") / LINE_BP)).otherwise(
        0
    )
    block_id = floor(col("region_no") / BLOCK_LINES)
    numbered_regions = running_aggregate(
        sequences.regions,
        ["acc"],
        block_id,
        ["region_no"],
        {"last_line": record_line_count},
    )

    coordinates = format_string("%s:%d-%d(%s)", "seqid", "start", "end", "strand")
    header = when(has_bases, concat(lit(">"), concat_ws(" ", "name", coordinates)))
    headers = checkpoint_dataframe(
        numbered_regions.select(
            *REGION_KEYS,
            (col("last_line") - record_line_count + 1).alias("line_no"),
            header.alias("line_text"),
        )
    )
    sequence_lines = salted_lookup(
        sequences.pieces, headers.drop("line_text"), REGION_KEYS, salt_by="piece_no"
    ).select(
        *REGION_KEYS,
        (col("line_no") + 1 + col("piece_no") * CHUNK_LINES).alias("line_no"),
        regexp_replace("bases", f"(?s)(.{{{LINE_BP}}})(?=.)", "$1\n").alias(
            "line_text"
        ),
    )
    file_path = concat(encode_path_name(col("acc"), ascii_only=True), lit(".fasta"))
    write_text_files(
        headers.unionByName(sequence_lines).withColumn("file_path", file_path),
        output_dir,
    )


def extract_regions(
    spark: SparkSession, data_dir: str, bed_path: str, output_dir: str
) -> DataFrame:
    """Extract the regions in an ``<accession>.bed`` file, or a directory of them, to ``<accession>.fasta`` files.

    Returns each line's ``acc``, ``line_no``, ``length_bp`` and ``outcome``: either the outcome from
    :func:`fetch_region_sequences` or the line's validation error. Existing output is overwritten file by file.
    """
    acc = decode_path_name(regexp_replace("file_name", r"\.bed\z", ""))
    bed_records = checkpoint_dataframe(
        parse_bed(read_text_files(spark, bed_path, "*.bed").withColumn("acc", acc))
    )
    sequences = fetch_region_sequences(
        open_genomes(DataFolder(spark, data_dir)),
        bed_records.filter(col("flaw").isNull()),
    )
    write_region_fasta(sequences, output_dir)

    invalid_records = bed_records.filter(col("flaw").isNotNull()).select(
        *REGION_KEYS, lit(0), "flaw"
    )
    return (
        sequences.regions.select(*REGION_KEYS, "length_bp", "outcome")
        .union(invalid_records)
        .withColumnRenamed("region_no", "line_no")
    )


def _flank_region(is_left: bool, flank_bp: int) -> Column:
    """Build the region struct for a gene's left or right flank. The upstream flank sorts first in the output file."""
    is_upstream = (col("strand") != "-") == is_left
    return struct(
        when(is_upstream, "upstream").otherwise("downstream").alias("side"),
        (2 * col("line_no") + (~is_upstream).cast("int")).alias("region_no"),
        (col("start") - flank_bp if is_left else col("end") + 1).alias("start"),
        (col("start") - 1 if is_left else col("end") + flank_bp).alias("end"),
    )


def gene_flanks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    flank_bp: int = FLANK_BP,
) -> DataFrame:
    """Extract ``flank_bp`` bases upstream and downstream of every gene, and report whether each flank is complete.

    A gene next to a ``contig_end`` or a ``gap`` of unknown bases may be truncated by the assembly rather than
    misannotated. Other flanks are ``whole``, or ``unplaced`` if their contig is missing from the assembly. Writes the
    ``flanks`` table, and ``fasta/<accession>.fasta`` for promoter and terminator searches.
    """
    if flank_bp < 1:
        raise ValueError("A flank needs at least one base.")
    output_dir = output_dir or new_work_dir(spark, "gene_flanks")
    data = DataFolder(spark, data_dir)
    flanks = (
        deduplicate_features_by_id(data.read("gff_lines"), "gene", "gene_id")
        .select(
            "acc",
            "gene_id",
            "seqid",
            "strand",
            inline(
                array(_flank_region(True, flank_bp), _flank_region(False, flank_bp))
            ),
        )
        .withColumn("name", concat_ws(":", "gene_id", "side"))
    )
    sequences = fetch_region_sequences(open_genomes(data), flanks)
    chunks = checkpoint_as_parquet(sequences.pieces, "flank_pieces")
    write_region_fasta(sequences._replace(pieces=chunks), f"{output_dir}/fasta")

    bases_by_col = {"gc_bases": "GC", "n_bases": "N"}
    base_counts = chunks.groupBy(*REGION_KEYS).agg(
        *[
            F.sum(count_letters(col("bases"), letters)).alias(name)
            for name, letters in bases_by_col.items()
        ]
    )
    state = (
        when(col("outcome") == "unknown_contig", "unplaced")
        .when(col("outcome") != "whole", "contig_end")
        .when(col("n_bases") > 0, "gap")
        .otherwise("whole")
    )
    (
        sequences.regions.join(base_counts, REGION_KEYS, "left")
        .fillna(0, subset=list(bases_by_col))
        .select(
            "acc",
            "gene_id",
            "side",
            state.alias("state"),
            "seqid",
            "start",
            "end",
            "strand",
            "length_bp",
            *bases_by_col,
        )
        .withColumnsRenamed({"seqid": "seq_id", "start": "start_pos", "end": "end_pos"})
        .write.parquet(f"{output_dir}/flanks")
    )
    return spark.read.parquet(f"{output_dir}/flanks")
