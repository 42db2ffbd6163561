"""Transfer annotations to unannotated assemblies.

An assembly is often published twice, as ``GCA_`` and as ``GCF_``, and in several versions, but annotated only once.
When related assemblies contain identical contigs, regardless of sequence id or strand, features can be transferred
exactly without alignment.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    lit,
    min_by,
    regexp_replace,
    struct,
    translate,
    when,
    xxhash64,
)

from contigrade.functions.layout import encode_path_name
from contigrade.functions.skew import salted_lookup
from contigrade.operators.comparison import fingerprint_contigs
from contigrade.scratch import checkpoint_dataframe, new_work_dir
from contigrade.sources.fasta import parse_fasta_records
from contigrade.sources.files import write_text_files
from contigrade.sources.gff import FIELDS, extract_gff_features
from contigrade.sources.store import (
    assign_bucket,
    loading,
    read_table,
    compute_fingerprint,
    compute_salt,
)


def accession_stem(acc: Column) -> Column:
    """Strip the database prefix and version from an accession to get the key shared by related assemblies."""
    return regexp_replace(acc, r"\AGC[AF]_|\.[0-9]+\z", "")


def _fingerprint_by_seqid(fasta_lines: DataFrame) -> DataFrame:
    """Return contig fingerprints per accession and non-empty ``seqid``, keeping the first contig for duplicate ids."""
    # Record numbers depend only on headers, so sequence lines can be skipped when extracting ids.
    ids = parse_fasta_records(
        fasta_lines.filter(col("line_text").contains(">"))
    ).select("acc", "record_no", "seq_id")
    return (
        fingerprint_contigs(fasta_lines)
        .join(ids.filter(col("seq_id") != ""), ["acc", "record_no"])
        .groupBy("acc", col("seq_id").alias("seqid"))
        .agg(
            min_by(struct("length_bp", "sequence", "either_strand"), "record_no").alias(
                "contig"
            )
        )
        .select("acc", "seqid", "contig.*")
    )


def transfer_features(
    pairs: DataFrame, fasta_lines: DataFrame, gff_lines: DataFrame
) -> DataFrame:
    """Transfer the features of each ``donor_acc`` to its paired target ``acc``.

    A feature is ``unplaced`` if it does not lie on a donor contig. Otherwise it is ``unmatched``, ``moved`` or
    ``ambiguous`` when its contig matches zero, one or multiple target contigs, respectively. A moved feature gets
    the target's ``seq_id``, ``start_pos``, ``end_pos`` and ``strand``, flipped if the contig is reverse-complemented,
    and a new ``line_text``. Contigs are compared only by fingerprint, and duplicates are aggregated into a count
    before the join with the features.
    """
    accessions = pairs.select(
        explode(array("acc", "donor_acc")).alias("acc")
    ).distinct()
    contigs = checkpoint_dataframe(
        _fingerprint_by_seqid(
            salted_lookup(fasta_lines, accessions, ["acc"], compute_salt(fasta_lines))
        )
    )
    contig_matches = contigs.groupBy("acc", "either_strand").agg(
        count("*").alias("matches"),
        F.min(struct("seqid", "sequence")).alias("counterpart"),
    )

    features = extract_gff_features(gff_lines).select(
        col("acc").alias("donor_acc"), "line_no", *FIELDS
    )
    candidates = salted_lookup(features, pairs, ["donor_acc"], salt_by="line_no")
    donor_contigs = contigs.withColumnRenamed("acc", "donor_acc")
    with_contigs = salted_lookup(
        candidates, donor_contigs, ["donor_acc", "seqid"], salt_by="line_no", how="left"
    )
    with_matches = salted_lookup(
        with_contigs,
        contig_matches,
        ["acc", "either_strand"],
        salt_by="line_no",
        how="left",
    )

    start = col("start")
    end = col("end")
    strand = col("strand")
    exclusive_end = col("length_bp") + 1
    outcome = (
        when(~(end < exclusive_end).eqNullSafe(True), "unplaced")
        .when(col("matches").isNull(), "unmatched")
        .when(col("matches") == 1, "moved")
        .otherwise("ambiguous")
    )
    is_reversed = col("sequence") != col("counterpart.sequence")
    target_coords = {
        "seqid": col("counterpart.seqid"),
        "start": when(is_reversed, exclusive_end - end).otherwise(start),
        "end": when(is_reversed, exclusive_end - start).otherwise(end),
        "strand": when(
            is_reversed & strand.isin("+", "-"), translate(strand, "+-", "-+")
        ).otherwise(strand),
    }
    is_moved = col("outcome") == "moved"
    return (
        with_matches.withColumn("outcome", outcome)
        .withColumns(
            {name: when(is_moved, value) for name, value in target_coords.items()}
        )
        .withColumn("line_text", when(is_moved, concat_ws("\t", *FIELDS)))
        .select("acc", "donor_acc", "line_no", "outcome", *target_coords, "line_text")
        .withColumnsRenamed({"seqid": "seq_id", "start": "start_pos", "end": "end_pos"})
    )


def select_best_donor_annotations(transfers: DataFrame) -> DataFrame:
    """Return each target's moved features from the donor that contributes the most, as ``gff_lines`` rows."""
    moved_features = transfers.filter(col("outcome") == "moved")
    best_donors = (
        moved_features.groupBy("acc", "donor_acc")
        .count()
        .groupBy("acc")
        .agg(F.max(struct("count", "donor_acc"))["donor_acc"].alias("donor_acc"))
    )
    best_donor_features = salted_lookup(
        moved_features, best_donors, ["acc", "donor_acc"], salt_by="line_no"
    )
    return best_donor_features.select("acc", "line_no", "line_text")


def annotation_transfer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transfer features to each unannotated assembly from its GCA/GCF counterpart and its other versions.

    Writes the ``transfers`` table (see :func:`transfer_features`), a ``gff3/<target>/<donor>.gff3`` with the moved
    features of each pair, and ``skipped``, which lists the assemblies that receive no features.
    """
    output_dir = output_dir or new_work_dir(spark, "annotation_transfer")
    fasta_lines = read_table(spark, data_dir, "fasta_lines")
    gff_lines = read_table(spark, data_dir, "gff_lines")

    accessions = checkpoint_dataframe(
        fasta_lines.select("acc", lit(False).alias("annotated"))
        .union(gff_lines.select("acc", lit(True)))
        .groupBy("acc")
        .agg(bool_or("annotated").alias("annotated"))
        .withColumn("stem", accession_stem(col("acc")))
    )
    targets = accessions.filter(~col("annotated")).select("acc", "stem")
    donors = accessions.filter(col("annotated")).select(
        col("acc").alias("donor_acc"), "stem"
    )
    pairs = salted_lookup(targets, donors, ["stem"], salt_by="acc").drop("stem")

    transfer_features(pairs, fasta_lines, gff_lines).write.parquet(
        f"{output_dir}/transfers"
    )
    transfers = spark.read.parquet(f"{output_dir}/transfers")

    file_path = format_string(
        "%s/%s.gff3", encode_path_name(col("acc")), encode_path_name(col("donor_acc"))
    )
    moved_features = transfers.filter(col("outcome") == "moved")
    lines = moved_features.select(file_path.alias("file_path"), "line_no", "line_text")
    headers = lines.groupBy("file_path").agg(
        F.min("line_no") - 1, lit("##gff-version 3")
    )
    write_text_files(lines.union(headers), f"{output_dir}/gff3")

    skipped_targets = targets.join(
        moved_features.select("acc").distinct(), "acc", "left_anti"
    )
    skipped_targets.select(format_string("%s gets no feature", "acc")).write.text(
        f"{output_dir}/skipped"
    )
    return transfers.drop("line_text")


def borrow_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the output of :func:`select_best_donor_annotations` into ``gff_lines`` for the next run to assess.

    Loading an assembly's own annotation later replaces the transferred one. Returns the changes made by the load.
    """
    with loading(spark, data_dir) as load:
        work_dir = new_work_dir(spark, "annotation_transfer")
        annotation_transfer(spark, data_dir, work_dir)
        lines = select_best_donor_annotations(
            spark.read.parquet(f"{work_dir}/transfers")
        )
        fingerprint = compute_fingerprint(xxhash64(*lines.columns)).alias("fingerprint")
        targets = checkpoint_dataframe(
            lines.groupBy("acc").agg(fingerprint, count("*").alias("rows"))
        )
        load.replace_accessions(
            "gff_lines",
            lines.repartitionByRange(assign_bucket(col("acc")), "line_no"),
            targets,
        )
    return load.changes()
