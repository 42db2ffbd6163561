"""Annotation structure metrics: feature counts, gene models, coverage, overlaps and validation errors."""

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    try_divide,
    when,
)

from contigrade.functions.skew import (
    BLOCK_BP,
    running_aggregate,
    salted_join,
    salted_lookup,
)
from contigrade.scratch import checkpoint_dataframe, new_work_dir
from contigrade.sources.fasta import parse_fasta_records, named_contigs
from contigrade.sources.gff import (
    deduplicate_features_by_id,
    extract_gff_features,
    parse_gff_lines,
    get_transcript_children,
)
from contigrade.sources.store import read_table

# Bin widths for the gene overlap range join. The largest exceeds any valid GFF3 position.
GENE_BIN_WIDTHS = tuple(8**power for power in range(3, 15))
# Bins with more gene starts than this are salted to spread their candidate pairs across tasks.
CROWDED_BIN = 256


def feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count features and distinct sequences per annotation and feature type, with total and maximum feature length."""
    features = extract_gff_features(read_table(spark, data_dir, "gff_lines"))
    length = col("end") - col("start") + 1
    return features.groupBy("acc", col("type").alias("feature_type")).agg(
        count("*").alias("features"),
        count_distinct("seqid").alias("sequences"),
        F.sum(length).alias("total_bp"),
        F.max(length).alias("longest_bp"),
    )


def gene_model_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each annotation's gene models: counts, lengths, single-exon genes and annotated UTRs.

    Counts are rolled up from child features to transcripts, then genes, then distinct gene lengths. The exact
    median is computed from that histogram, so no task has to hold all genes of an annotation.
    """
    gff_lines = read_table(spark, data_dir, "gff_lines")
    length = col("end") - col("start") + 1
    feature_type = col("type")

    child_stats = (
        get_transcript_children(
            gff_lines, "exon", "CDS", "five_prime_UTR", "three_prime_UTR"
        )
        .groupBy("acc", "transcript_id")
        .agg(
            count_if(feature_type == "exon").alias("exons"),
            F.sum(when(feature_type == "exon", length)).alias("exon_bp"),
            count_if(feature_type == "CDS").alias("cds_pieces"),
            F.max((feature_type == "five_prime_UTR").cast("int")).alias(
                "transcripts_with_utr5"
            ),
            F.max((feature_type == "three_prime_UTR").cast("int")).alias(
                "transcripts_with_utr3"
            ),
        )
    )
    metric_cols = ["transcripts", "transcript_bp", *child_stats.columns[2:]]

    # A transcript affects single_exon for every parent gene, but its metrics are counted only once: under its
    # first parent, or under a null gene_id if it has none.
    is_first_parent = coalesce("parent_no", lit(0)) == 0
    transcripts_by_gene = (
        deduplicate_features_by_id(gff_lines, "mRNA", "transcript_id")
        .join(child_stats, ["acc", "transcript_id"], "left")
        .withColumns({"transcripts": lit(1), "transcript_bp": length})
        .select(
            "acc",
            *metric_cols,
            posexplode_outer("parents").alias("parent_no", "gene_id"),
        )
        .groupBy("acc", "gene_id")
        .agg(
            bool_and(col("exons").eqNullSafe(1)).alias("single_exon"),
            *[
                F.sum(when(is_first_parent, col(name))).alias(name)
                for name in metric_cols
            ],
        )
    )
    is_gene = col("gene_bp").isNotNull()
    length_histogram = (
        deduplicate_features_by_id(gff_lines, "gene", "gene_id")
        .select("acc", "gene_id", length.alias("gene_bp"))
        .join(transcripts_by_gene, ["acc", "gene_id"], "full")
        .unionByName(
            extract_gff_features(gff_lines).select("acc"), allowMissingColumns=True
        )
        .groupBy("acc", "gene_bp")
        .agg(
            count("gene_bp").alias("genes"),
            count_if(is_gene & col("single_exon").isNull()).alias(
                "genes_without_transcript"
            ),
            count_if(is_gene & col("single_exon")).alias("single_exon_genes"),
            *[coalesce(F.sum(name), lit(0)).alias(name) for name in metric_cols],
        )
    )

    annotation_window = Window.partitionBy("acc")
    running_count = F.sum("genes").over(annotation_window.orderBy("gene_bp"))
    median_rank = F.sum("genes").over(annotation_window) / 2
    count_cols = [
        "genes",
        "transcripts",
        "exons",
        "cds_pieces",
        "genes_without_transcript",
        "single_exon_genes",
        "transcripts_with_utr5",
        "transcripts_with_utr3",
    ]
    return (
        length_histogram.withColumn(
            "in_the_middle",
            median_rank.between(running_count - col("genes"), running_count),
        )
        .groupBy("acc")
        .agg(
            *[F.sum(name).alias(name) for name in count_cols],
            try_divide(F.sum(col("gene_bp") * col("genes")), F.sum("genes")).alias(
                "mean_gene_bp"
            ),
            avg(when(col("in_the_middle"), col("gene_bp"))).alias("median_gene_bp"),
            F.max("gene_bp").alias("max_gene_bp"),
            try_divide(F.sum("transcript_bp"), F.sum("transcripts")).alias(
                "mean_transcript_bp"
            ),
            try_divide(F.sum("exon_bp"), F.sum("exons")).alias("mean_exon_bp"),
        )
    )


def transcript_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each transcript's exon, intron, coding and UTR lengths using only its exon and CDS features.

    Many files do not annotate introns or UTRs, so deriving them is the only way to compare annotations.
    """
    gff_lines = read_table(spark, data_dir, "gff_lines")
    is_exon = col("type") == "exon"
    is_cds = col("type") == "CDS"

    transcript_window = Window.partitionBy("acc", "transcript_id")
    preceding_window = (
        Window.partitionBy("acc", "transcript_id", "type")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Count only positions past the maximum end of preceding features ("reach") to avoid double-counting overlaps.
    trimmed_start = greatest("start", col("reach") + 1)
    trimmed_bp = col("end") - trimmed_start + 1
    before_cds_bp = least("end", col("cds_start") - 1) - trimmed_start + 1
    after_cds_bp = col("end") - greatest(trimmed_start, col("cds_end") + 1) + 1
    intron_bp = col("start") - col("reach") - 1
    length_specs = {
        "exon_bp": (is_exon, trimmed_bp),
        "intron_bp": (is_exon, intron_bp),
        "cds_bp": (is_cds, trimmed_bp),
        "before_cds_bp": (is_exon, before_cds_bp),
        "after_cds_bp": (is_exon, after_cds_bp),
    }
    structures = (
        get_transcript_children(gff_lines, "exon", "CDS")
        .withColumns(
            {
                "cds_start": F.min(when(is_cds, col("start"))).over(transcript_window),
                "cds_end": F.max(when(is_cds, col("end"))).over(transcript_window),
            }
        )
        .withColumn("reach", F.max("end").over(preceding_window))
        .groupBy("acc", "transcript_id")
        .agg(
            count_if(is_exon).alias("exons"),
            count_if(is_exon & (intron_bp > 0)).alias("introns"),
            *[
                F.sum(when(cond & (bp > 0), bp).otherwise(0)).alias(name)
                for name, (cond, bp) in length_specs.items()
            ],
        )
    )

    coding_strand = when(col("cds_bp") > 0, col("strand"))
    left_utr_bp = col("before_cds_bp")
    right_utr_bp = col("after_cds_bp")
    metric_cols = ["exons", "exon_bp", "introns", "intron_bp", "cds_bp"]
    return (
        deduplicate_features_by_id(gff_lines, "mRNA", "transcript_id")
        .join(structures, ["acc", "transcript_id"], "left")
        .fillna(0, subset=metric_cols)
        .select(
            "acc",
            "transcript_id",
            "strand",
            *metric_cols,
            when(coding_strand == "+", left_utr_bp)
            .when(coding_strand == "-", right_utr_bp)
            .alias("utr5_bp"),
            when(coding_strand == "+", right_utr_bp)
            .when(coding_strand == "-", left_utr_bp)
            .alias("utr3_bp"),
        )
    )


def longest_isoforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one transcript per gene so that isoforms don't inflate protein-based QC.

    Transcripts are ranked by longest CDS, with ties broken by longest total exon length, then smallest ID.
    """
    gff_lines = read_table(spark, data_dir, "gff_lines")
    length = col("end") - col("start") + 1
    transcript_lengths = (
        get_transcript_children(gff_lines, "exon", "CDS")
        .groupBy("acc", "transcript_id")
        .agg(
            F.sum(when(col("type") == "CDS", length)).alias("cds_bp"),
            F.sum(when(col("type") == "exon", length)).alias("exon_bp"),
        )
    )
    sort_key = struct(-col("cds_bp"), -col("exon_bp"), "transcript_id")
    return (
        deduplicate_features_by_id(gff_lines, "mRNA", "transcript_id")
        .join(transcript_lengths, ["acc", "transcript_id"], "left")
        .fillna(0, subset=["cds_bp", "exon_bp"])
        .withColumn("gene_id", explode("parents"))
        .groupBy("acc", "gene_id")
        .agg(
            count("*").alias("isoforms"),
            min_by(struct("transcript_id", "cds_bp", "exon_bp"), sort_key).alias(
                "longest"
            ),
        )
        .join(
            deduplicate_features_by_id(gff_lines, "gene", "gene_id"), ["acc", "gene_id"]
        )
        .select("acc", "gene_id", "isoforms", "longest.*")
    )


def annotation_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each annotation internally and against its assembly, returning one row per invalid line and error."""
    records = parse_fasta_records(read_table(spark, data_dir, "fasta_lines"))
    lines = checkpoint_dataframe(
        parse_gff_lines(read_table(spark, data_dir, "gff_lines"))
        .filter(col("is_feature") | col("flaw").isNotNull())
        .select(
            "acc",
            "line_no",
            "is_feature",
            "seqid",
            "type",
            "start",
            "end",
            "strand",
            "phase",
            "id",
            "parents",
        )
    )
    features = lines.filter(col("is_feature"))

    checks = {
        "unknown_seqid": col("contig_bp").isNull(),
        "past_end": col("end") > col("contig_bp"),
        "bad_cds": (col("type") == "CDS")
        & ~(col("strand").isin("+", "-") & col("phase").isin("0", "1", "2")),
    }
    failed_checks = array_compact(
        array(*[when(failed, name) for name, failed in checks.items()])
    )
    lines_with_contigs = salted_lookup(
        lines, named_contigs(records), ["acc", "seqid"], salt_by="line_no", how="left"
    )
    line_errors = lines_with_contigs.select(
        "acc",
        "line_no",
        explode(
            when(col("is_feature"), failed_checks).otherwise(lit(["malformed"]))
        ).alias("problem"),
    )

    # One lookup table resolves both a feature's parent IDs and, for genes and transcripts, its own ID.
    first_occurrences = (
        features.filter(col("id").isNotNull())
        .groupBy("acc", col("id").alias("named_id"))
        .agg(
            F.min(struct("line_no", "seqid", "start", "end")).alias("holder"),
            F.min(when(col("type") == "gene", col("line_no"))).alias("gene_line"),
            F.min(when(col("type") == "mRNA", col("line_no"))).alias("mrna_line"),
        )
    )
    own_id = when(col("type").isin("gene", "mRNA"), col("id"))
    id_references = features.select(
        "acc",
        "line_no",
        "seqid",
        "type",
        "start",
        "end",
        posexplode(concat(array(own_id), "parents")).alias("parent_no", "named_id"),
    ).filter(col("named_id").isNotNull())
    first_line_of_type = when(col("type") == "gene", col("gene_line")).otherwise(
        col("mrna_line")
    )
    is_outside_parent = (
        (col("holder.seqid") != col("seqid"))
        | (col("holder.start") > col("start"))
        | (col("holder.end") < col("end"))
    )
    error_type = (
        when(
            col("parent_no") == 0,
            when(col("line_no") > first_line_of_type, "repeated_id"),
        )
        .when(col("holder").isNull(), "missing_parent")
        .when(is_outside_parent, "outside_parent")
    )
    reference_errors = (
        salted_lookup(
            id_references,
            first_occurrences,
            ["acc", "named_id"],
            salt_by="line_no",
            how="left",
        )
        .select("acc", "line_no", error_type.alias("problem"))
        .filter(col("problem").isNotNull())
        .distinct()
    )
    return line_errors.unionByName(reference_errors)


def overlapping_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping genes, which can indicate merged, split or spurious gene models.

    Two genes overlap if and only if the later one starts inside the earlier one. The range join assigns each gene
    to the one or two bins it spans at the smallest width that fits it, then looks up each start at every width
    in use. Each pair is therefore matched once, and a chromosome-length gene needs no more rows than a short one.
    """
    gff_lines = read_table(spark, data_dir, "gff_lines")
    length = col("end") - col("start") + 1
    bin_width = coalesce(
        *[when(length <= width, lit(width).cast("long")) for width in GENE_BIN_WIDTHS]
    )
    genes = checkpoint_dataframe(
        deduplicate_features_by_id(gff_lines, "gene", "gene_id").select(
            "acc",
            "seqid",
            bin_width.alias("width"),
            struct("start", "gene_id", "end", "strand").alias("gene"),
        )
    )
    distinct_widths = genes.agg(collect_set("width")).first()[0]

    start_bin = floor(col("gene.start") / col("width"))
    end_bin = floor(col("gene.end") / col("width"))
    intervals = genes.select(
        "acc",
        "seqid",
        "width",
        explode(sequence(start_bin, end_bin)).alias("bin"),
        col("gene").alias("earlier"),
    )
    starts = genes.withColumn(
        "width", explode(lit(distinct_widths).cast("array<long>"))
    ).select(
        "acc", "seqid", "width", start_bin.alias("bin"), col("gene").alias("later")
    )
    earlier, later = col("earlier"), col("later")
    return (
        salted_join(
            starts,
            intervals,
            ["acc", "seqid", "width", "bin"],
            salt_by="later",
            rows_per_salt=CROWDED_BIN,
        )
        .filter((earlier < later) & (later["start"] <= earlier["end"]))
        .select(
            "acc",
            least(earlier["gene_id"], later["gene_id"]).alias("gene_a"),
            greatest(earlier["gene_id"], later["gene_id"]).alias("gene_b"),
            "seqid",
            (least(earlier["end"], later["end"]) - later["start"] + 1).alias(
                "overlap_bp"
            ),
            (
                (earlier["strand"] == later["strand"]) & later["strand"].isin("+", "-")
            ).alias("same_strand"),
            (
                (later["end"] <= earlier["end"]) | (later["start"] == earlier["start"])
            ).alias("nested"),
        )
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gene, exon and CDS coverage and gene density for each assembly.

    Features are sorted by start, and each contributes only the positions past the maximum end of preceding features.
    """
    gff_lines = read_table(spark, data_dir, "gff_lines")
    records = parse_fasta_records(read_table(spark, data_dir, "fasta_lines"))
    contigs = checkpoint_dataframe(
        records.filter(col("length_bp") > 0).select(
            "acc", "record_no", "seq_id", "length_bp"
        )
    )
    type_by_col = {"gene_bp": "gene", "exon_bp": "exon", "cds_bp": "CDS"}

    intervals = (
        extract_gff_features(gff_lines, *type_by_col.values())
        .groupBy("acc", "seqid", "type", "start")
        .agg(F.max("end").alias("end"))
    )
    intervals_with_max_end = running_aggregate(
        salted_lookup(
            intervals, named_contigs(contigs), ["acc", "seqid"], salt_by="start"
        ),
        keys=["acc", "record_no", "type"],
        block=floor(col("start") / BLOCK_BP),
        order=["start"],
        values={"reach": least("end", "contig_bp")},
        aggregate=F.max,
        include_own=False,
    )
    trimmed_bp = greatest(
        least("end", "contig_bp") - greatest("reach", col("start") - 1), lit(0)
    )
    coverage = intervals_with_max_end.groupBy("acc").agg(
        *[
            F.sum(when(col("type") == feature_type, trimmed_bp)).alias(name)
            for name, feature_type in type_by_col.items()
        ]
    )
    gene_counts = (
        deduplicate_features_by_id(gff_lines, "gene", "gene_id")
        .groupBy("acc")
        .agg(count("*").alias("genes"))
    )
    return (
        contigs.groupBy("acc")
        .agg(F.sum("length_bp").alias("total_bp"))
        .join(coverage, "acc", "left")
        .join(gene_counts, "acc", "left")
        .fillna(0)
        .select(
            "acc",
            "total_bp",
            *type_by_col,
            (100 * col("gene_bp") / col("total_bp")).alias("gene_pct"),
            (col("genes") * 1e6 / col("total_bp")).alias("genes_per_mb"),
        )
    )


def feature_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every feature ID to its root ancestors, with the shortest path length to each.

    Uses pointer jumping: each iteration doubles the distance from an ID to the ancestors it points to, so
    a chain of a thousand parents takes ten iterations. An ID with no reachable root, because of a missing
    parent or a cycle, gets one row with an empty ``root_id``.
    """
    checkpoint_dir = new_work_dir(spark, "feature_roots")
    features = extract_gff_features(read_table(spark, data_dir, "gff_lines"))
    edges = checkpoint_dataframe(
        features.filter(col("id").isNotNull())
        .select(
            "acc",
            col("id").alias("feature_id"),
            explode_outer("parents").alias("ancestor"),
        )
        .distinct()
    )
    nodes = edges.groupBy("acc", "feature_id").agg(
        (count("ancestor") == 0).alias("at_root")
    )
    pointers = (
        nodes.filter(col("at_root"))
        .withColumns({"ancestor": col("feature_id"), "depth": lit(0)})
        .unionByName(
            edges.dropna().withColumns({"at_root": lit(False), "depth": lit(1)})
        )
    )

    # Checkpoint every iteration to truncate the lineage and let AQE handle skew from parents with many children.
    for iteration in itertools.count(1):
        next_hops = pointers.select(
            "acc",
            col("feature_id").alias("via"),
            "ancestor",
            "at_root",
            col("depth").alias("further"),
        )
        pointers = (
            pointers.filter(~col("at_root"))
            .select("acc", "feature_id", col("ancestor").alias("via"), "depth")
            .join(next_hops, ["acc", "via"])
            .select(
                "acc",
                "feature_id",
                "ancestor",
                "at_root",
                (col("depth") + col("further")).alias("depth"),
            )
            .unionByName(pointers.filter(col("at_root")))
            .groupBy("acc", "feature_id", "ancestor", "at_root")
            .agg(F.min("depth").alias("depth"))
        )
        pointers.write.parquet(f"{checkpoint_dir}/{iteration}")
        pointers = spark.read.schema(pointers.schema).parquet(
            f"{checkpoint_dir}/{iteration}"
        )
        # All roots fewer than 2**iteration hops away are resolved. Depths are contiguous, so if no ID has depth
        # 2**iteration - 1, none is deeper and the unresolved pointers (e.g. in cycles) cannot reach a new root.
        unresolved_count, max_depth = pointers.agg(
            count_if(~col("at_root")), F.max(when(col("at_root"), col("depth")))
        ).first()
        if not unresolved_count or max_depth != 2**iteration - 1:
            break

    return (
        nodes.drop("at_root")
        .join(pointers.filter(col("at_root")), ["acc", "feature_id"], "left")
        .select(
            "acc", "feature_id", coalesce("ancestor", lit("")).alias("root_id"), "depth"
        )
    )
