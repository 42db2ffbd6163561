"""Contiguity and composition metrics for each assembly, computed from its sequence.

Nx is the length of the contig at which the cumulative length, longest first, reaches x% of the
total, and Lx is that contig's rank. These metrics are computed from a length distribution with one row
per distinct length, which avoids sorting individual contigs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    floor,
    format_string,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    translate,
    try_divide,
    when,
    zeroifnull,
)

from contigrade.functions.layout import encode_path_name
from contigrade.functions.skew import BLOCK_BP, BLOCK_LINES, running_aggregate
from contigrade.functions.text import count_letters
from contigrade.scratch import checkpoint_dataframe, new_work_dir
from contigrade.settings import MIN_CONTIG_BP
from contigrade.sources.fasta import (
    parse_fasta_records,
    locate_gaps,
    compute_part_stats,
    split_into_tiles,
)
from contigrade.sources.files import write_small_files
from contigrade.sources.manifest import parse_manifest_entries
from contigrade.sources.results import REPORT_METRICS
from contigrade.sources.store import read_table

LIGHT_STATS_PCTS = (50, 60, 70, 80, 90, 100)
# Must evenly divide the sequence tile length so that no window spans two tiles.
GC_WINDOW_BP = 100


def build_length_distribution(
    contigs: DataFrame, keys: Sequence[str], also_sum: Sequence[str] = ()
) -> DataFrame:
    """Aggregate contigs to one row per key and distinct ``length_bp``, with running totals over longer contigs.

    Adds ``contigs``, ``rung_bp``, ``contigs_above``, ``bp_above`` and the key's ``total_bp``. An assembly
    of T bases has at most sqrt(2T) distinct lengths, so each window partition stays small regardless of
    the contig count: under 80,000 rows for three gigabases.
    """
    length_desc_window = Window.partitionBy(*keys).orderBy(col("length_bp").desc())
    running_window = length_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = length_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        contigs.groupBy(*keys, "length_bp")
        .agg(
            count("length_bp").alias("contigs"),
            F.sum("length_bp").alias("rung_bp"),
            *[F.sum(name).alias(name) for name in also_sum],
        )
        .withColumns(
            {
                "contigs_above": F.sum("contigs").over(running_window) - col("contigs"),
                "bp_above": F.sum("rung_bp").over(running_window) - col("rung_bp"),
                "total_bp": F.sum("rung_bp").over(full_window),
            }
        )
    )


def _contigs_to_reach(pct: int | Column) -> Column:
    """Return how many contigs of the row's length bring the cumulative length to ``pct`` percent of the total."""
    return ceil(
        (col("total_bp") * pct - col("bp_above") * 100) / (col("length_bp") * 100)
    )


def _nx(pct: int) -> Column:
    """Return the aggregate expression for Nx over a length distribution."""
    return F.max(
        when(_contigs_to_reach(pct).between(1, col("contigs")), col("length_bp"))
    )


def _lx(pct: int) -> Column:
    """Return the aggregate expression for Lx over a length distribution."""
    contigs_needed = _contigs_to_reach(pct)
    return F.max(
        when(
            contigs_needed.between(1, col("contigs")),
            col("contigs_above") + contigs_needed,
        )
    )


def compute_report_metrics(
    records: DataFrame, min_contig_bp: int = MIN_CONTIG_BP
) -> DataFrame:
    """Compute the ten report metrics per accession, using contigs of at least ``min_contig_bp``."""
    # Null out short records instead of filtering them, so an assembly with only short contigs still gets a row.
    meets_min_length = col("length_bp") >= max(min_contig_bp, 1)
    contigs = records.select(
        "acc",
        *[
            when(meets_min_length, col(name)).alias(name)
            for name in ("length_bp", "gc_bases", "at_bases")
        ],
    )
    return (
        build_length_distribution(contigs, ["acc"], also_sum=["gc_bases", "at_bases"])
        .groupBy("acc")
        .agg(
            coalesce(F.sum("rung_bp"), lit(0)).alias("total_length_bp"),
            F.sum("contigs").alias("num_contigs"),
            F.max("length_bp").alias("largest_contig_bp"),
            *[_nx(pct).alias(f"n{pct}_bp") for pct in (50, 75, 90)],
            *[_lx(pct).alias(f"l{pct}") for pct in (50, 75, 90)],
            try_divide(
                100 * F.sum("gc_bases"), F.sum("gc_bases") + F.sum("at_bases")
            ).alias("gc_pct"),
        )
    )


def format_metrics_file(*extra_cols: str) -> Column:
    """Format a :func:`compute_report_metrics` row as tab-separated name/value lines, omitting null metrics.

    ``extra_cols`` are count columns to append, each labelled with its column name.
    """
    values = {name: col(column) for column, name, _ in REPORT_METRICS}
    values |= {name: zeroifnull(name) for name in extra_cols}
    values["GC (%)"] = col("gc_pct").cast("decimal(5,2)")
    lines = [
        concat(lit(f"{name}\t"), value.cast("string")) for name, value in values.items()
    ]
    return concat_ws("\n", concat(lit("Assembly\t"), "acc"), *lines, lit(""))


def compute_light_statistics(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute sizes, N50 to N100, and unknown base and gap counts per accession, using all non-empty contigs.

    ``extra_aggs`` are evaluated over the output of :func:`build_length_distribution` in the same pass.
    """
    return (
        build_length_distribution(
            records.filter(col("length_bp") > 0), ["acc"], also_sum=["n_bases", "gaps"]
        )
        .groupBy("acc")
        .agg(
            # List these first so the aliases below don't shadow the input columns they reference.
            *extra_aggs,
            F.sum("contigs").alias("contigs"),
            F.sum("rung_bp").alias("total_bp"),
            (F.sum("rung_bp") / F.sum("contigs")).alias("mean_bp"),
            F.max("length_bp").alias("largest_bp"),
            *[
                metric
                for pct in LIGHT_STATS_PCTS
                for metric in (_nx(pct).alias(f"n{pct}"), _lx(pct).alias(f"l{pct}"))
            ],
            F.sum("n_bases").alias("n_count"),
            F.sum("gaps").alias("gaps"),
        )
    )


def format_statistics_file() -> Column:
    """Format a :func:`compute_light_statistics` row as a human-readable summary."""
    return concat(
        format_string("stats for %s\n", "acc"),
        format_string(
            "sum = %d, n = %d, ave = %.2f, largest = %d\n",
            "total_bp",
            "contigs",
            "mean_bp",
            "largest_bp",
        ),
        *[
            format_string(f"N{pct} = %d, n = %d\n", f"n{pct}", f"l{pct}")
            for pct in LIGHT_STATS_PCTS
        ],
        format_string("N_count = %d\nGaps = %d\n", "n_count", "gaps"),
    )


def _cumulative_percent_bounds(first_pct: int) -> tuple[Column, Column]:
    """Return the lowest and highest integer percent thresholds that the cumulative length reaches within a row."""
    previous_pct = floor(col("bp_above") * 100 / col("total_bp"))
    min_pct = when(col("bp_above") == 0, first_pct).otherwise(previous_pct + 1)
    max_pct = floor((col("bp_above") + col("rung_bp")) * 100 / col("total_bp"))
    return min_pct, max_pct


def _explode_percent_thresholds(contigs: DataFrame, first_pct: int) -> DataFrame:
    """Explode the length distribution to one row per integer ``pct`` threshold reached by the cumulative length."""
    min_pct, max_pct = _cumulative_percent_bounds(first_pct)
    return (
        build_length_distribution(contigs, ["acc"])
        .filter(min_pct <= max_pct)
        .withColumn("pct", explode(sequence(min_pct.cast("int"), max_pct.cast("int"))))
    )


def downsample_length_curve() -> Column:
    """Aggregate a length distribution into exact cumulative curve points: the first, plus one per integer percent."""

    def compute_point(pct: Column) -> Column:
        contigs_needed = greatest(_contigs_to_reach(pct), lit(1))
        return array(
            col("contigs_above") + contigs_needed,
            col("bp_above") + contigs_needed * col("length_bp"),
        )

    min_pct, max_pct = _cumulative_percent_bounds(first_pct=0)
    points = when(
        min_pct <= max_pct, transform(sequence(min_pct, max_pct), compute_point)
    )
    return array_distinct(sort_array(flatten(collect_list(points))))


def compute_downsampled_curves(records: DataFrame) -> DataFrame:
    """Return one row per :func:`downsample_length_curve` point, at most 101 per accession."""
    return (
        build_length_distribution(records.filter(col("length_bp") > 0), ["acc"])
        .groupBy("acc")
        .agg(downsample_length_curve().alias("points"))
        .select("acc", explode("points").alias("point"))
        .select(
            "acc",
            col("point")[0].alias("contig_index"),
            col("point")[1].alias("cumulative_bp"),
        )
    )


def assembly_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_contig_bp: int = MIN_CONTIG_BP,
) -> DataFrame:
    """Compute size, N50/N75/N90, L50/L75/L90 and GC content of every assembly.

    Writes the table ``assembly_metrics`` and a ``metrics/<accession>.tsv`` for each assembly.
    """
    output_dir = output_dir or new_work_dir(spark, "assembly_metrics")
    records = parse_fasta_records(read_table(spark, data_dir, "fasta_lines"))

    compute_report_metrics(records, min_contig_bp).write.parquet(
        f"{output_dir}/assembly_metrics"
    )
    metrics = spark.read.parquet(f"{output_dir}/assembly_metrics")

    files = metrics.select(
        format_string("%s.tsv", encode_path_name(col("acc"))).alias("file_path"),
        format_metrics_file().alias("file_text"),
    )
    write_small_files(files, f"{output_dir}/metrics")
    return metrics


def light_assembly_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute lightweight statistics for every assembly, with no minimum contig length.

    Writes the table ``assembly_stats`` and a ``stats/<accession>.txt`` for each assembly.
    """
    output_dir = output_dir or new_work_dir(spark, "light_assembly_stats")
    records = parse_fasta_records(read_table(spark, data_dir, "fasta_lines"))

    compute_light_statistics(records).write.parquet(f"{output_dir}/assembly_stats")
    statistics = spark.read.parquet(f"{output_dir}/assembly_stats")

    files = statistics.select(
        format_string("%s.txt", encode_path_name(col("acc"))).alias("file_path"),
        format_statistics_file().alias("file_text"),
    )
    write_small_files(files, f"{output_dir}/stats")
    return statistics


def nx_curve(
    spark: SparkSession, data_dir: str, min_contig_bp: int = MIN_CONTIG_BP
) -> DataFrame:
    """Compute each assembly's Nx curve, N1 to N100, for a fuller view of contiguity than N50 alone."""
    records = parse_fasta_records(read_table(spark, data_dir, "fasta_lines"))
    return _explode_percent_thresholds(
        records.filter(col("length_bp") >= max(min_contig_bp, 1)), first_pct=1
    ).select(
        "acc",
        "pct",
        col("length_bp").alias("nx_bp"),
        (col("contigs_above") + _contigs_to_reach(col("pct"))).alias("lx"),
    )


def cumulative_length_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's cumulative length at every contig, longest first.

    Contigs of equal length are interchangeable, so points are generated from the length distribution without
    sorting contigs. To avoid skew, large length groups are split into blocks and repartitioned before exploding.
    """
    entries = parse_manifest_entries(read_table(spark, data_dir, "manifest_lines"))
    records = parse_fasta_records(read_table(spark, data_dir, "fasta_lines"))

    block_end = least(col("first_of_block") + BLOCK_LINES - 1, col("contigs"))
    return (
        build_length_distribution(records.filter(col("length_bp") > 0), ["acc"])
        .join(entries.select("species", "acc").distinct(), "acc")
        .withColumn(
            "first_of_block",
            explode(sequence(lit(1), col("contigs"), lit(BLOCK_LINES))),
        )
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            "acc",
            "length_bp",
            "first_of_block",
        )
        .withColumn("on_rung", explode(sequence("first_of_block", block_end)))
        .select(
            "species",
            "acc",
            (col("contigs_above") + col("on_rung")).alias("contig_index"),
            translate("species", "_", " ").alias("label"),
            "length_bp",
            ((col("bp_above") + col("on_rung") * col("length_bp")) / 1e6).alias(
                "cumulative_mb"
            ),
        )
    )


def thinned_length_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each cumulative length curve for plotting.

    No omitted point exceeds the preceding retained point by more than 1% of the assembly's length.
    """
    return compute_downsampled_curves(
        parse_fasta_records(read_table(spark, data_dir, "fasta_lines"))
    )


def contig_length_quantiles(
    spark: SparkSession, data_dir: str, pcts: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate quantiles of each assembly's contig lengths with a mergeable sketch, within 0.01% rank error."""
    records = parse_fasta_records(read_table(spark, data_dir, "fasta_lines"))
    return (
        records.filter(col("length_bp") > 0)
        .groupBy("acc")
        .agg(
            count("*").alias("contigs"),
            percentile_approx(
                "length_bp", [pct / 100 for pct in pcts], accuracy=10_000
            ).alias("length_bp"),
        )
        .withColumn("pct", lit(list(pcts)))
        .select("acc", "contigs", inline(arrays_zip("pct", "length_bp")))
        .select("acc", "pct", "contigs", "length_bp")
    )


def assembly_length_classes(
    spark: SparkSession,
    data_dir: str,
    thresholds_bp: Sequence[int] = (0, 1000, 5000, 10_000, 25_000, 50_000),
) -> DataFrame:
    """Summarize each assembly at several minimum contig lengths, to help choose a length filter.

    ``aun_bp`` is the area under the Nx curve, i.e. the length-weighted mean contig length. Unlike
    N50, it doesn't jump when a single contig crosses the 50% threshold.
    """
    records = parse_fasta_records(read_table(spark, data_dir, "fasta_lines"))
    meets_min_length = col("length_bp") >= col("min_contig_bp")
    retained_bp = when(meets_min_length, col("length_bp")).otherwise(0)
    return (
        records.filter(col("length_bp") > 0)
        .withColumn("min_contig_bp", explode(lit(list(thresholds_bp))))
        .groupBy("acc", "min_contig_bp")
        .agg(
            count_if(meets_min_length).alias("contigs"),
            F.sum(retained_bp).alias("total_bp"),
            try_divide(F.sum(retained_bp**2), F.sum(retained_bp)).alias("aun_bp"),
            try_divide(
                1e5 * F.sum(when(meets_min_length, col("n_bases"))), F.sum(retained_bp)
            ).alias("n_per_100_kbp"),
        )
    )


def assembly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate every run of unknown bases and flag those at either end of their contig."""
    gaps = locate_gaps(compute_part_stats(read_table(spark, data_dir, "fasta_lines")))
    gap_start = col("gap_end") - col("gap_bp") + 1
    return gaps.select(
        "acc",
        "record_no",
        gap_start.alias("gap_start"),
        "seq_id",
        "gap_end",
        "gap_bp",
        ((gap_start == 1) | (col("gap_end") == col("contig_bp"))).alias("at_edge"),
    )


def broken_scaffold_stats(
    spark: SparkSession,
    data_dir: str,
    min_contig_bp: int = MIN_CONTIG_BP,
    min_gap_bp: int = 10,
) -> DataFrame:
    """Compare contiguity before and after splitting scaffolds at their gaps.

    A large drop in N50 indicates that contiguity comes from scaffolding rather than contiguous sequence.
    """
    fasta_lines = read_table(spark, data_dir, "fasta_lines")
    min_length_bp = max(min_contig_bp, 1)
    parts = checkpoint_dataframe(
        compute_part_stats(fasta_lines).filter(col("contig_bp") >= min_length_bp)
    )

    # Treat each scaffold's end as a zero-length gap so that its last segment is included.
    gaps = (
        locate_gaps(parts)
        .filter(col("gap_bp") >= min_gap_bp)
        .select("acc", "record_no", "gap_end", "gap_bp")
    )
    ends = parts.select(
        "acc", "record_no", col("contig_bp").alias("gap_end"), lit(0).alias("gap_bp")
    ).distinct()
    breakpoints = running_aggregate(
        checkpoint_dataframe(gaps.unionByName(ends)),
        keys=["acc", "record_no"],
        block=floor(col("gap_end") / BLOCK_BP),
        order=["gap_end", col("gap_bp").desc()],
        values={"previous_cut": col("gap_end")},
        aggregate=F.max,
        include_own=False,
    )
    lengths = (
        breakpoints.select(
            "acc",
            when(col("gap_bp") == 0, col("gap_end")).alias("scaffold"),
            (col("gap_end") - col("gap_bp") - coalesce("previous_cut", lit(0))).alias(
                "piece"
            ),
        )
        .unpivot("acc", ["scaffold", "piece"], "unit", "length_bp")
        .filter(col("length_bp") >= min_length_bp)
    )
    unit_metrics = (
        build_length_distribution(lengths, ["acc", "unit"])
        .groupBy("acc", "unit")
        .agg(
            F.sum("contigs").alias("units"),
            F.sum("rung_bp").alias("bp"),
            _nx(50).alias("n50_bp"),
        )
    )
    pivot_aggs = []
    for unit in ("scaffold", "piece"):
        is_unit = col("unit") == unit
        pivot_aggs += [
            F.sum(when(is_unit, col("units")).otherwise(0)).alias(f"{unit}s"),
            F.sum(when(is_unit, col("bp")).otherwise(0)).alias(f"{unit}_bp"),
            F.max(when(is_unit, col("n50_bp"))).alias(f"{unit}_n50_bp"),
        ]
    return unit_metrics.groupBy("acc").agg(*pivot_aggs)


def gc_window_histogram(
    spark: SparkSession, data_dir: str, min_contig_bp: int = MIN_CONTIG_BP
) -> DataFrame:
    """Count each assembly's 100-base windows by integer GC percentage. A second peak may indicate contamination.

    Excludes each contig's trailing partial window and any window in which fewer than half the bases are known.
    """
    tiles = split_into_tiles(read_table(spark, data_dir, "fasta_lines"))
    known_bases = col("gc_bases") + col("at_bases")
    gc_pct = when(
        known_bases * 2 >= GC_WINDOW_BP,
        floor(100 * col("gc_bases") / known_bases).cast("int"),
    )
    return (
        tiles.filter(col("contig_bp") >= min_contig_bp)
        .select(
            "acc",
            explode(
                regexp_extract_all("bases", lit(f"(?s).{{{GC_WINDOW_BP}}}"), 0)
            ).alias("window"),
        )
        .select(
            "acc",
            count_letters(col("window"), "GC").alias("gc_bases"),
            count_letters(col("window"), "AT").alias("at_bases"),
        )
        .withColumn("gc_pct", gc_pct)
        .groupBy("acc", "gc_pct")
        .agg(count("gc_pct").alias("windows"))
        .filter(col("windows") > 0)
        .withColumn(
            "share", col("windows") / F.sum("windows").over(Window.partitionBy("acc"))
        )
    )
