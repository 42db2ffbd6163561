"""Incrementally updated tables that tolerate interrupted writes.

Each commit writes a new numbered directory, and existing ones are immutable. A commit is visible only once Spark
has written its ``_SUCCESS`` marker, so readers and later commits ignore partial output from an interrupted write.
"""

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    max_by,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    when,
)

from contigrade.functions.skew import BLOCK_LINES, salted_lookup
from contigrade.functions.text import parse_number
from contigrade.operators.assembly import compute_report_metrics
from contigrade.scratch import checkpoint_dataframe
from contigrade.settings import MIN_CONTIG_BP
from contigrade.sources.fasta import parse_fasta_records
from contigrade.sources.files import task_filesystem
from contigrade.sources.results import get_latest_versions

ASSEMBLY_TABLE_SCHEMA = "acc string, run_no int, status string, num_contigs long, total_length_bp long, n50_bp long"
METRIC_STORE_SCHEMA = (
    "species string, acc string, written_at timestamp_ntz, file_id long, "
    "metric_name string, value_text string, value_num double"
)
# Interval, in commits, between full snapshots of the metric store.
COMMITS_PER_SNAPSHOT = 16


def _list_commits(spark: SparkSession, table_dir: str) -> tuple[list[int], int]:
    """Return the ids of a table's completed commits, oldest first, and the next unused commit id."""
    filesystem, root = task_filesystem(spark, table_dir)
    entries = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    ids = sorted(int(entry.base_name) for entry in entries if entry.base_name.isdigit())
    markers = filesystem.get_file_info(
        [f"{root}/{commit_id}/_SUCCESS" for commit_id in ids]
    )
    return [
        commit_id for commit_id, marker in zip(ids, markers) if marker.is_file
    ], max(ids, default=0) + 1


def extend_assembly_table(
    accessions: DataFrame,
    fasta_lines: DataFrame,
    table_dir: str,
    run_no: int,
    min_contig_bp: int = MIN_CONTIG_BP,
) -> DataFrame:
    """Append statistics for the ``accessions`` missing from the stored table, and return the full table.

    Existing rows are never recomputed or rewritten, so resuming an interrupted run or extending its manifest
    processes only the remaining genomes. An accession without FASTA is stored as ``skipped``.
    """
    spark = accessions.sparkSession
    commits, next_commit = _list_commits(spark, table_dir)
    commit_dirs = [f"{table_dir}/{commit_id}" for commit_id in commits]
    next_commit_dir = f"{table_dir}/{next_commit}"
    existing_rows = spark.read.schema(ASSEMBLY_TABLE_SCHEMA).parquet(*commit_dirs)

    pending_accs = checkpoint_dataframe(
        accessions.select("acc").distinct().join(existing_rows, "acc", "left_anti")
    )
    if pending_accs.isEmpty():
        return existing_rows

    # Salting by block keeps adjacent lines together so they can still be merged into runs.
    pending_lines = salted_lookup(
        fasta_lines, pending_accs, ["acc"], salt_by=floor(col("line_no") / BLOCK_LINES)
    )
    new_rows = pending_accs.join(
        compute_report_metrics(parse_fasta_records(pending_lines), min_contig_bp),
        "acc",
        "left",
    ).select(
        "acc",
        lit(run_no).alias("run_no"),
        when(col("num_contigs").isNull(), "skipped").otherwise("done").alias("status"),
        "num_contigs",
        "total_length_bp",
        "n50_bp",
    )
    new_rows.write.parquet(next_commit_dir)
    return spark.read.schema(ASSEMBLY_TABLE_SCHEMA).parquet(
        *commit_dirs, next_commit_dir
    )


def merge_metric_files(qc_files: DataFrame, store_dir: str) -> DataFrame:
    """Upsert a batch of result files into the long-format assembly metrics table, and return the table's metrics.

    A metrics file replaces all stored rows for its sample if it is newer than the stored version.
    A version without metrics, such as a placeholder, is kept as a tombstone row with a null metric name, so a
    late-arriving older version can't restore stale values. Merges are idempotent and independent of batch order.

    Each merge writes only the changed samples, and readers select the latest version per sample. To keep
    reads cheap, every sixteenth commit is a full snapshot, after which earlier commits are no longer read.
    """
    spark = qc_files.sparkSession
    key_cols = ["species", "acc"]
    version = struct("written_at", "file_id")

    def read_store(commit_ids: list[int]) -> DataFrame:
        snapshot_id = max(
            (
                commit_id
                for commit_id in commit_ids
                if commit_id % COMMITS_PER_SNAPSHOT == 0
            ),
            default=0,
        )
        return (
            spark.read.schema(METRIC_STORE_SCHEMA)
            .parquet(
                *[
                    f"{store_dir}/{commit_id}"
                    for commit_id in commit_ids
                    if commit_id >= snapshot_id
                ]
            )
            .withColumn(
                "is_newest",
                version == F.max(version).over(Window.partitionBy(*key_cols)),
            )
            .filter(col("is_newest"))
            .drop("is_newest")
        )

    commits, next_commit = _list_commits(spark, store_dir)
    existing_rows = read_store(commits)
    newer_files = checkpoint_dataframe(
        get_latest_versions(qc_files.filter(col("kind") == "metrics"))
        .join(
            existing_rows.groupBy(*key_cols).agg(
                F.max(version).alias("stored_version")
            ),
            key_cols,
            "left",
        )
        .filter(col("stored_version").isNull() | (version > col("stored_version")))
    )
    lines = transform(split("file_text", "[\r\n]"), lambda line: split(line, "\t"))
    metric_lines = F.filter(
        lines, lambda cells: (size(cells) >= 2) & (cells[0] != "Assembly")
    )
    new_rows = (
        newer_files.select(
            *key_cols,
            "written_at",
            "file_id",
            posexplode_outer(metric_lines).alias("place", "cells"),
        )
        .groupBy(
            *key_cols, "written_at", "file_id", col("cells")[0].alias("metric_name")
        )
        .agg(max_by(col("cells")[1], "place").alias("value_text"))
        .withColumn("value_num", parse_number(col("value_text")))
    )
    if next_commit % COMMITS_PER_SNAPSHOT == 0:
        new_rows = existing_rows.join(newer_files, key_cols, "left_anti").unionByName(
            new_rows
        )
    new_rows.write.parquet(f"{store_dir}/{next_commit}")

    return (
        read_store([*commits, next_commit])
        .filter(col("metric_name").isNotNull())
        .select(*key_cols, "metric_name", "value_text", "value_num", "file_id")
    )
