"""Translate annotated transcripts and evaluate the external evidence that they encode real proteins.

The first jobs splice coding sequences from the assembly. The others aggregate ``protein_hits`` (matches
in protein databases) and ``transcript_calls`` (coding scores and transposon flags). Both tables may
contain duplicate rows and reference unknown transcripts, and NaN is treated as a missing value.
"""

import itertools
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_overlap,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnan,
    length,
    lit,
    min_by,
    regexp_extract_all,
    regexp_replace,
    replace,
    str_to_map,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from contigrade.functions.graph import connected_components
from contigrade.functions.layout import encode_path_name
from contigrade.functions.skew import LOOKUP_ROWS, salted_join, salted_lookup
from contigrade.functions.text import reverse_complement
from contigrade.operators.completeness import annotated_scores, score_line
from contigrade.operators.taxonomy import kingdoms_of
from contigrade.scratch import checkpoint_dataframe, new_work_dir
from contigrade.settings import (
    ANALYSES,
    DB_TAGS,
    LINEAGES,
    MAX_EVALUE,
    MIN_CODING_SCORE,
)
from contigrade.sources.files import write_small_files, write_text_files
from contigrade.sources.gff import (
    deduplicate_features_by_id,
    extract_gff_features,
    get_transcript_children,
)
from contigrade.sources.manifest import parse_manifest_entries, resolve_accessions
from contigrade.sources.results import build_lineage_labels
from contigrade.sources.sequence_index import SequenceIndex, open_genomes, spliced_bases
from contigrade.sources.store import DataFolder, read_table

# The standard genetic code, with the codons in the usual order TTT, TTC, TTA, TTG, TCT and so on.
GENETIC_CODE = dict(
    zip(
        map("".join, itertools.product("TCAG", repeat=3)),
        "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG",
    )
)
STOP_CODONS = [codon for codon, residue in GENETIC_CODE.items() if residue == "*"]
# Donor-acceptor motifs (the first and last two bases of an intron) recognised by the spliceosomes.
SPLICE_MOTIFS = ("GT-AG", "GC-AG", "AT-AC")


def splice_coding_sequences(
    genomes: DataFrame | SequenceIndex, gff_lines: DataFrame
) -> DataFrame:
    """Build the spliced coding sequence of every transcript that has CDS segments.

    Columns: ``acc``, ``transcript_id``, ``line_no``, the ``coding`` sequence (5' to 3', starting at the first
    complete codon), its ``codons``, and their ``residues`` with ``*`` for a stop and ``X`` for a codon with an
    ambiguous base. The last three are null if the contig is unknown or a segment extends past its end.
    """
    window = Window.partitionBy("acc", "transcript_id")
    is_minus_strand = col("strand") == "-"
    segment = struct("start", "end", "phase")
    first_segment = when(is_minus_strand, F.max(segment).over(window)).otherwise(
        F.min(segment).over(window)
    )
    cds_intervals = (
        deduplicate_features_by_id(gff_lines, "mRNA", "transcript_id")
        .drop("start", "end")
        .join(get_transcript_children(gff_lines, "CDS"), ["acc", "transcript_id"])
        .withColumn("phase", first_segment["phase"])
        .select(
            "acc",
            "transcript_id",
            "line_no",
            "seqid",
            "strand",
            "phase",
            "start",
            "end",
        )
    )

    sense_bases = when(is_minus_strand, reverse_complement(col("bases"))).otherwise(
        col("bases")
    )
    codon_table = str_to_map(
        lit(",".join(f"{codon}:{residue}" for codon, residue in GENETIC_CODE.items()))
    )
    return (
        spliced_bases(genomes, cds_intervals)
        .select(
            "acc",
            "transcript_id",
            "line_no",
            substr(sense_bases, col("phase") + 1).alias("coding"),
        )
        .withColumn("codons", regexp_extract_all("coding", lit("(?s)..."), 0))
        .withColumn(
            "residues",
            array_join(transform("codons", lambda codon: codon_table[codon]), "", "X"),
        )
    )


def protein_extraction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Translate every coding transcript to produce the query protein sets for annotation QC.

    Writes the table ``proteins`` and one ``fasta/<accession>.faa`` per accession, in annotation order.
    """
    output_dir = output_dir or new_work_dir(spark, "protein_extraction")
    genomes = open_genomes(DataFolder(spark, data_dir))
    gff_lines = read_table(spark, data_dir, "gff_lines")

    translated = (
        splice_coding_sequences(genomes, gff_lines)
        .filter(col("coding").isNotNull())
        .select(
            "acc",
            "transcript_id",
            "line_no",
            length("coding").cast("long").alias("coding_bp"),
            regexp_replace("residues", r"\*\z", "").alias("protein"),
        )
    )
    translated.write.parquet(f"{output_dir}/proteins")
    proteins = spark.read.parquet(f"{output_dir}/proteins")

    fasta_records = proteins.select(
        format_string("%s.faa", encode_path_name(col("acc"))).alias("file_path"),
        "line_no",
        concat(lit(">"), "transcript_id", lit("\n"), "protein").alias("line_text"),
    )
    write_text_files(fasta_records, f"{output_dir}/fasta")
    return proteins.drop("line_no")


def coding_model_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each annotation's coding models that lack a start or stop codon or contain an internal stop codon."""
    genomes = open_genomes(DataFolder(spark, data_dir))
    gff_lines = read_table(spark, data_dir, "gff_lines")

    non_terminal_codons = F.slice(
        "codons", 1, greatest(array_size("codons") - 1, lit(0))
    )
    models = splice_coding_sequences(genomes, gff_lines).select(
        "acc",
        col("coding").startswith("ATG").alias("has_start"),
        coalesce(try_element_at("codons", lit(-1)).isin(STOP_CODONS), lit(False)).alias(
            "has_stop"
        ),
        arrays_overlap(non_terminal_codons, lit(STOP_CODONS)).alias("stops_early"),
    )
    has_start = col("has_start")
    has_stop = col("has_stop")
    return (
        models.groupBy("acc")
        .agg(
            count("*").alias("models"),
            count_if(has_start.isNull()).alias("unresolved"),
            count_if(has_start & has_stop).alias("complete"),
            count_if(~has_start & has_stop).alias("no_start"),
            count_if(has_start & ~has_stop).alias("no_stop"),
            count_if(~has_start & ~has_stop).alias("neither"),
            count_if("stops_early").alias("inner_stop"),
        )
        .withColumn("complete_pct", 100 * col("complete") / col("models"))
    )


def splice_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each annotation's distinct introns by splice motif.

    Many non-canonical motifs suggest incorrect gene models or an annotation of another assembly version. Only the
    two bases at each end of an intron are fetched, regardless of its length.
    """
    genomes = open_genomes(DataFolder(spark, data_dir))
    gff_lines = read_table(spark, data_dir, "gff_lines")

    preceding_exons_window = (
        Window.partitionBy("acc", "transcript_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stranded = deduplicate_features_by_id(gff_lines, "mRNA", "transcript_id").filter(
        col("strand").isin("+", "-")
    )
    splice_sites = (
        get_transcript_children(gff_lines, "exon")
        .withColumn("intron_start", F.max("end").over(preceding_exons_window) + 1)
        .select(
            "acc",
            "transcript_id",
            "intron_start",
            (col("start") - col("intron_start")).alias("intron_bp"),
        )
        .filter(col("intron_bp") >= 4)
        .join(stranded, ["acc", "transcript_id"])
        .select("acc", "seqid", "strand", "intron_start", "intron_bp")
        .distinct()
        .withColumn(
            "start",
            explode(array("intron_start", col("intron_start") + col("intron_bp") - 2)),
        )
        .withColumn("end", col("start") + 1)
    )

    site_bases = when(col("strand") == "-", reverse_complement(col("bases"))).otherwise(
        col("bases")
    )
    motif = concat_ws("-", substring(site_bases, 1, 2), substring(site_bases, 3, 2))
    return (
        spliced_bases(genomes, splice_sites)
        .filter(col("bases").isNotNull())
        .groupBy(
            "acc",
            when(motif.isin(*SPLICE_MOTIFS), motif).otherwise("other").alias("motif"),
        )
        .agg(count("*").alias("introns"), avg("intron_bp").alias("mean_intron_bp"))
        .withColumn(
            "share_pct",
            100 * col("introns") / F.sum("introns").over(Window.partitionBy("acc")),
        )
    )


def reconcile_transcript_calls(transcript_calls: DataFrame) -> DataFrame:
    """Return one row per transcript with its maximum ``coding_score`` and whether any call flags a ``transposon``."""
    return transcript_calls.groupBy("acc", "transcript_id").agg(
        F.max(when(~isnan("coding_score"), col("coding_score"))).alias("coding_score"),
        bool_or("transposon").alias("transposon"),
    )


def get_required_evidence_tables(
    analyses: Sequence[str], lineages: Sequence[str]
) -> list[str]:
    """Return the names of the evidence tables the analyses read, skipping ``markers`` if there are no lineages."""
    if unknown := set(analyses) - set(ANALYSES):
        raise ValueError(
            f"Unknown analyses {sorted(unknown)}; choose from {list(ANALYSES)}"
        )
    return sorted(
        {
            table
            for name in analyses
            if lineages or name != "markers"
            for table in ANALYSES[name]
        }
    )


def compute_annotation_statistics(
    annotations: DataFrame,
    tables: Mapping[str, DataFrame | SequenceIndex],
    analyses: Sequence[str],
    db_tags: Sequence[str],
    lineages: Sequence[str],
) -> DataFrame:
    """Run the selected analyses and return one row per ``acc`` of ``annotations``, with its TSV in ``file_text``.

    ``tables`` holds ``fasta_lines`` (or their index), ``gff_lines`` and the tables listed by
    :func:`get_required_evidence_tables`. If ``annotations`` has a ``taxid`` column, it is included in the TSV.
    The taxonomy analysis requires that column.
    """
    gff_lines = tables["gff_lines"]
    transcript_key = ["acc", "transcript_id"]
    headers = {"acc": "Accession"} | (
        {"taxid": "NCBI_TaxID"} if "taxid" in annotations.columns else {}
    )
    statistics = annotations

    # Most analyses add a DataFrame of boolean flags on transcripts. These are unioned and aggregated together:
    # a column ending in _pct becomes a percentage of transcripts, and any other becomes a count.
    flag_dfs = [
        extract_gff_features(gff_lines, "mRNA")
        .filter(col("id").isNotNull())
        .select("acc", col("id").alias("transcript_id"), lit(True).alias("transcripts"))
    ]
    if "gene_models" in analyses:
        gene_stats = (
            deduplicate_features_by_id(gff_lines, "gene", "gene_id")
            .groupBy("acc")
            .agg(
                count("*").alias("genes"),
                avg(col("end") - col("start") + 1).alias("mean_gene_bp"),
            )
        )
        statistics = statistics.join(gene_stats.hint("merge"), "acc", "left").fillna(
            {"genes": 0}
        )
        headers["genes"] = "Gene_Models (N)"
        headers["transcripts"] = "Transcript_Models (N)"
        headers["mean_gene_bp"] = "Mean Gene Length (bp)"

    if "utrs" in analyses:
        utrs = extract_gff_features(
            gff_lines, "five_prime_UTR", "three_prime_UTR"
        ).select(
            "acc",
            explode("parents").alias("transcript_id"),
            (col("type") == "five_prime_UTR").alias("with_utr5"),
            (col("type") == "three_prime_UTR").alias("with_utr3"),
        )
        flag_dfs.append(utrs)
        headers["with_utr5"] = "Transcripts with 5'UTR (N)"
        headers["with_utr3"] = "Transcripts with 3'UTR (N)"

    if "complete_models" in analyses:
        last_codon = substr(
            "coding", length("coding") - length("coding") % 3 - 2, lit(3)
        )
        is_complete = col("coding").startswith("ATG") & last_codon.isin(STOP_CODONS)
        models = splice_coding_sequences(tables["fasta_lines"], gff_lines)
        flag_dfs.append(
            models.select(*transcript_key, is_complete.alias("complete_models"))
        )
        headers["complete_models"] = "Complete_Models (N)"

    if "markers" in analyses and lineages:
        score_lines = []
        for lineage, label in build_lineage_labels(lineages).items():
            score_lines.append(
                F.max(when(col("lineage") == lineage, score_line())).alias(
                    f"{label}_scores"
                )
            )
            headers[f"{label}_scores"] = f"Annotation_BUSCO_{lineage}"
        accessions = annotations.select("acc")
        scores = annotated_scores(
            accessions, gff_lines, tables["markers"], tables["marker_hits"], lineages
        )
        statistics = statistics.join(
            scores.groupBy("acc").agg(*score_lines).hint("merge"), "acc", "left"
        )

    if "coding" in analyses:
        is_coding = (col("coding_score") >= MIN_CODING_SCORE) & ~isnan("coding_score")
        flag_dfs.append(
            tables["transcript_calls"].select(
                *transcript_key, is_coding.alias("coding_pct")
            )
        )
        headers["coding_pct"] = "PSAURON SCORE"
    if "transposons" in analyses:
        transposon_flags = [
            col("transposon").alias(name) for name in ("transposons", "transposon_pct")
        ]
        flag_dfs.append(
            tables["transcript_calls"].select(*transcript_key, *transposon_flags)
        )
        headers["transposons"] = "DETENGA_FPV"
        headers["transposon_pct"] = "DETENGA_FP%"

    if "taxonomy" in analyses:
        kingdoms = kingdoms_of(tables["taxa"])
        kingdom_lookup = kingdoms.select(
            col("taxid").cast("string"), col("kingdom").alias("own_kingdom")
        )
        acc_kingdoms = salted_lookup(
            annotations, kingdom_lookup, ["taxid"], salt_by="acc"
        ).select("acc", "own_kingdom")
        hits = (
            tables["protein_hits"]
            .filter(col("evalue") <= MAX_EVALUE)
            .withColumnRenamed("subject_taxid", "taxid")
        )
        hits = salted_lookup(
            hits, kingdoms, ["taxid"], salt_by=struct(*transcript_key), how="left"
        )
        hits = salted_lookup(
            hits, acc_kingdoms, ["acc"], salt_by="transcript_id", how="left"
        )
        same_kingdom = col("kingdom") == col("own_kingdom")
        flag_dfs.append(
            hits.select(
                *transcript_key,
                lit(True).alias("with_hit"),
                same_kingdom.alias("consistent"),
            )
        )
        headers["with_hit"] = "OMArk With Hits (N)"
        headers["consistent"] = "OMArk Consistent (N)"

    if "homology" in analyses:
        db_cols = {tag: re.sub(r"\W", "_", tag.lower()) + "_pct" for tag in db_tags}
        hits = tables["protein_hits"].filter(
            (col("evalue") <= MAX_EVALUE) & col("db_tag").isin(list(db_tags))
        )
        flag_dfs.append(
            hits.select(
                *transcript_key,
                *[(col("db_tag") == tag).alias(db_cols[tag]) for tag in db_cols],
            )
        )
        headers |= {name: f"ProteinsWith{tag}Hits (%)" for tag, name in db_cols.items()}

    all_flags = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), flag_dfs
    )
    pct_cols = [name for name in all_flags.columns if name.endswith("_pct")]
    count_cols = [
        name for name in all_flags.columns if name not in (*transcript_key, *pct_cols)
    ]
    transcript_stats = (
        all_flags.groupBy(*transcript_key)
        .agg(*[bool_or(name).alias(name) for name in (*count_cols, *pct_cols)])
        .filter(col("transcripts"))
        .groupBy("acc")
        .agg(
            *[count_if(name).alias(name) for name in count_cols],
            *[(100 * count_if(name) / count("*")).alias(name) for name in pct_cols],
        )
    )

    fields = []
    for name in headers:
        field = (
            col(name).cast("decimal(15,2)")
            if name in (*pct_cols, "mean_gene_bp")
            else col(name)
        )
        for character in "%\t\r\n" if name in ("acc", "taxid") else "":
            field = replace(field, lit(character), lit(f"%{ord(character):02X}"))
        fields.append(field.cast("string"))
    row = array_join(array(*fields), "\t", null_replacement="NA")
    file_text = concat(lit("\t".join(headers.values()) + "\n"), row, lit("\n"))
    return (
        statistics.join(transcript_stats.hint("merge"), "acc", "left")
        .fillna(0, subset=count_cols)
        .select(*headers, file_text.alias("file_text"))
    )


def annotation_qc(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    analyses: Sequence[str] = ("gene_models", "coding", "transposons", "homology"),
    db_tags: Sequence[str] = DB_TAGS,
    lineages: Sequence[str] = LINEAGES,
) -> DataFrame:
    """Evaluate each sample's annotation: gene models, coding scores, transposon percentage and database support.

    Optional analyses report transcripts with ``utrs``, ``complete_models``, completeness for each of the
    ``lineages`` (``markers``), and proteins with a hit in the sample's kingdom (``taxonomy``).
    Writes the table ``annotation_qc``, a ``stats/<species>/<accession>.tsv`` for each sample, and
    ``skipped`` with the samples that are missing a genome or an annotation.
    """
    output_dir = output_dir or new_work_dir(spark, "annotation_qc")
    entries = parse_manifest_entries(read_table(spark, data_dir, "manifest_lines"))
    table_names = [
        "fasta_lines",
        "gff_lines",
        *get_required_evidence_tables(analyses, lineages),
    ]
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    genomes = tables["fasta_lines"].select("acc").distinct()
    annotations = tables["gff_lines"].select("acc").distinct()
    if "taxonomy" in analyses:
        accessions = resolve_accessions(
            entries, read_table(spark, data_dir, "taxonomy_files")
        )
        annotations = annotations.join(accessions.select("acc", "taxid"), "acc")

    statistics = compute_annotation_statistics(
        annotations, tables, analyses, db_tags, lineages
    )
    missing_input = when(col("has_fasta").isNull(), "FASTA").when(
        col("file_text").isNull(), "annotation"
    )
    samples = checkpoint_dataframe(
        entries.select("species", "acc")
        .distinct()
        .join(genomes.withColumn("has_fasta", lit(True)), "acc", "left")
        .join(statistics, "acc", "left")
        .select("species", *statistics.columns, missing_input.alias("lacks"))
    )

    skip_message = format_string("%s/%s skipped: no %s", "species", "acc", "lacks")
    samples.filter(col("lacks").isNotNull()).select(skip_message).write.text(
        f"{output_dir}/skipped"
    )

    evaluated = samples.filter(col("lacks").isNull()).drop("lacks")
    file_path = format_string(
        "%s/%s.tsv", encode_path_name(col("species")), encode_path_name(col("acc"))
    )
    write_small_files(
        evaluated.withColumn("file_path", file_path), f"{output_dir}/stats"
    )
    evaluated.drop("file_text", "transposons").write.parquet(
        f"{output_dir}/annotation_qc"
    )
    return spark.read.parquet(f"{output_dir}/annotation_qc")


def protein_hit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each annotation's percentage of proteins with a hit, for every database in ``protein_hits``."""
    gff_lines = read_table(spark, data_dir, "gff_lines")
    protein_hits = read_table(spark, data_dir, "protein_hits")
    protein_key = ["acc", "transcript_id"]

    proteins = checkpoint_dataframe(
        deduplicate_features_by_id(gff_lines, "mRNA", "transcript_id")
        .select(*protein_key)
        .join(
            get_transcript_children(gff_lines, "CDS").select(*protein_key).distinct(),
            protein_key,
        )
    )
    matched_protein_counts = (
        protein_hits.filter(col("evalue") <= MAX_EVALUE)
        .select(*protein_key, "db_tag")
        .distinct()
        .join(proteins, protein_key)
        .groupBy("acc", "db_tag")
        .agg(count("*").alias("proteins_with_hit"))
    )
    # The set stays small: there is one tag per configured database, regardless of the number of genomes.
    db_tags = protein_hits.agg(collect_set("db_tag")).scalar()
    return (
        proteins.groupBy("acc")
        .agg(count("*").alias("proteins"))
        .withColumn("db_tags", db_tags)
        .select("acc", explode("db_tags").alias("db_tag"), "proteins")
        .join(matched_protein_counts, ["acc", "db_tag"], "left")
        .fillna({"proteins_with_hit": 0})
        .withColumn("hit_pct", 100 * col("proteins_with_hit") / col("proteins"))
    )


def transposon_evidence_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate transposon flags and coding scores to show how many transcripts are likely spurious genes."""
    transcripts = deduplicate_features_by_id(
        read_table(spark, data_dir, "gff_lines"), "mRNA", "transcript_id"
    )
    reconciled_calls = reconcile_transcript_calls(
        read_table(spark, data_dir, "transcript_calls")
    )
    is_coding = col("coding_score") >= MIN_CODING_SCORE
    is_transposon = col("transposon")
    transposon_state = (
        when(is_transposon, "flagged")
        .when(~is_transposon, "clear")
        .otherwise("unscreened")
    )
    coding_state = (
        when(is_coding, "coding").when(~is_coding, "doubtful").otherwise("unscored")
    )
    return (
        transcripts.join(reconciled_calls, ["acc", "transcript_id"], "left")
        .groupBy(
            "acc",
            transposon_state.alias("transposon_state"),
            coding_state.alias("coding_state"),
        )
        .agg(count("*").alias("transcripts"))
        .withColumn(
            "share_pct",
            100
            * col("transcripts")
            / F.sum("transcripts").over(Window.partitionBy("acc")),
        )
    )


def best_protein_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best significant protein hit for each transcript and database.

    Hits are ranked by highest bit score, with ties broken by lowest e-value, smallest subject ID and highest identity.
    """
    hits = (
        read_table(spark, data_dir, "protein_hits")
        .filter(col("evalue") <= MAX_EVALUE)
        .replace(float("nan"), None, subset=["bitscore", "identity_pct"])
    )
    bitscore = col("bitscore")
    identity = col("identity_pct")
    sort_key = struct(
        bitscore.isNull(),
        -bitscore,
        "evalue",
        "subject_id",
        identity.isNull(),
        -identity,
    )
    return (
        hits.groupBy("acc", "transcript_id", "db_tag")
        .agg(
            min_by(
                struct("subject_id", "bitscore", "evalue", "identity_pct"), sort_key
            ).alias("best"),
            count_distinct("subject_id").alias("subjects"),
        )
        .select("acc", "transcript_id", "db_tag", "best.*", "subjects")
    )


def distinct_hit_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of proteins with hits and of matched subjects, per species and database.

    Hits are pre-aggregated into HyperLogLog sketches (standard error 0.8%) per accession before the join with
    the manifest, and the sketches are then merged per species.
    """
    entries = parse_manifest_entries(read_table(spark, data_dir, "manifest_lines"))
    protein_hits = read_table(spark, data_dir, "protein_hits")
    return (
        protein_hits.filter(col("evalue") <= MAX_EVALUE)
        .groupBy("acc", "db_tag")
        .agg(
            count("*").alias("hit_rows"),
            hll_sketch_agg(xxhash64("acc", "transcript_id"), lgConfigK=14).alias(
                "proteins"
            ),
            hll_sketch_agg(xxhash64("subject_id"), lgConfigK=14).alias("subjects"),
        )
        .join(entries.select("species", "acc").distinct(), "acc")
        .groupBy("species", "db_tag")
        .agg(
            F.sum("hit_rows").alias("hit_rows"),
            hll_sketch_estimate(hll_union_agg("proteins")).alias("proteins"),
            hll_sketch_estimate(hll_union_agg("subjects")).alias("subjects"),
        )
    )


def protein_families(
    spark: SparkSession, data_dir: str, min_identity_pct: float = 50.0
) -> DataFrame:
    """Cluster the proteins of all assemblies into families by the database proteins they match.

    Each protein's subjects are linked to its smallest subject ID, whose connected component is the protein's family.
    The graph therefore contains only subjects, so its size is bounded by the databases.
    """
    protein_key = ["acc", "transcript_id"]
    identity = col("identity_pct")
    hits = (
        read_table(spark, data_dir, "protein_hits")
        .filter(
            (col("evalue") <= MAX_EVALUE)
            & (identity >= min_identity_pct)
            & ~isnan(identity)
        )
        .select(*protein_key, col("subject_id").alias("other"))
    )
    proteins = checkpoint_dataframe(
        hits.groupBy(*protein_key).agg(F.min("other").alias("node"))
    )
    subject_families = connected_components(
        hits.join(proteins.hint("merge"), protein_key).select("node", "other")
    )

    members = checkpoint_dataframe(
        salted_join(
            proteins,
            subject_families,
            ["node"],
            struct(*protein_key),
            LOOKUP_ROWS,
            how="left",
        ).select(*protein_key, coalesce("component", "node").alias("family_id"))
    )
    family_sizes = members.groupBy("family_id").agg(
        count("*").alias("family_proteins"),
        count_distinct("acc").alias("family_assemblies"),
    )
    return salted_join(
        members, family_sizes, ["family_id"], struct(*protein_key), LOOKUP_ROWS
    ).select(*protein_key, "family_id", "family_proteins", "family_assemblies")
