"""Jobs that audit run artifacts: expected and existing files, disk usage, and cleanup and migration plans.

``artifacts`` is a file listing produced by :func:`contigrade.sources.files.list_files`. The jobs only
plan and report; none of them modifies a listed file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    forall,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from contigrade.functions.layout import (
    LAYOUTS,
    SOURCE_KINDS,
    classify_paths,
    expected_files,
    layout_path,
    get_latest_files,
)
from contigrade.settings import LINEAGES
from contigrade.sources.manifest import parse_manifest_entries
from contigrade.sources.store import read_table

# File kinds derived from each raw download.
DERIVED_KINDS_BY_SOURCE = {"source_fasta": ("fasta", "id_map"), "source_gff": ("gff",)}
# Lowercase config values that are interpreted as true.
TRUTHY_VALUES = ("true", "1", "yes")


def expected_artifacts(
    spark: SparkSession, data_dir: str, lineages: Sequence[str] = LINEAGES
) -> DataFrame:
    """Expand the manifest into every file expected from a completed run, with its path in both layouts."""
    entries = parse_manifest_entries(read_table(spark, data_dir, "manifest_lines"))
    path_cols = [col(name) for name in ("file_kind", "species", "acc", "lineage")]
    return expected_files(
        entries.select("species", "acc").distinct(), lineages
    ).withColumns(
        {f"{layout}_path": layout_path(layout, *path_cols) for layout in LAYOUTS}
    )


def artifact_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse layout, sample, kind and lineage from each path, and flag complete, non-empty files as usable."""
    is_usable = (coalesce("size_bytes", lit(0)) > 0) & ~col("incomplete")
    return classify_paths(read_table(spark, data_dir, "artifacts")).select(
        "file_path",
        "layout",
        "species",
        "acc",
        "file_kind",
        "lineage",
        is_usable.alias("usable"),
    )


def artifact_gaps(
    spark: SparkSession, data_dir: str, lineages: Sequence[str] = LINEAGES
) -> DataFrame:
    """Find expected outputs that are absent, incomplete or empty, and therefore missing from the reports."""
    entries = parse_manifest_entries(read_table(spark, data_dir, "manifest_lines"))
    latest_files = get_latest_files(read_table(spark, data_dir, "artifacts"))
    join_keys = ["species", "acc", "file_kind", "lineage"]
    problem = (
        when(col("file_path").isNull(), "absent")
        .when(col("incomplete"), "incomplete")
        .when(coalesce("size_bytes", lit(0)) <= 0, "empty")
    )
    return (
        expected_files(entries.select("species", "acc").distinct(), lineages)
        .join(latest_files, join_keys, "left")
        .select(*join_keys, problem.alias("problem"), "file_path")
        .filter(col("problem").isNotNull())
    )


def disk_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file counts and bytes per sample, per species, for files outside their directories, and overall."""
    files = classify_paths(read_table(spark, data_dir, "artifacts"))
    # A null placeholder row ensures the 'outside' and 'total' rows are emitted even when they have no files.
    placeholder_row = spark.range(1, numPartitions=1).select(
        lit(None).cast("string").alias("file_path")
    )
    scope = (
        when(grouping("species") == 1, "total")
        .when(grouping("acc") == 0, "sample")
        .when(col("species").isNull(), "outside")
        .otherwise("species")
    )
    return (
        files.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("species", "acc")
        .agg(
            scope.alias("scope"),
            count("file_path").alias("files"),
            count_if(col("size_bytes") == 0).alias("empty_files"),
            coalesce(F.sum("size_bytes"), lit(0)).alias("total_bytes"),
        )
        .filter((col("scope") != "sample") | col("acc").isNotNull())
        .fillna("", subset=["species", "acc"])
        .select("scope", "species", "acc", "files", "empty_files", "total_bytes")
    )


def source_cleanup(
    spark: SparkSession, data_dir: str, keep_source: bool | str = False
) -> DataFrame:
    """List raw downloads that are safe to delete because their co-located derived files are complete and up to date.

    Returns no rows if ``keep_source`` is enabled, either as a boolean or as a string from a config file.
    """
    entries = parse_manifest_entries(read_table(spark, data_dir, "manifest_lines"))
    files = classify_paths(read_table(spark, data_dir, "artifacts"))

    source = struct(
        "file_path",
        "file_kind",
        "modified_at",
        coalesce("size_bytes", lit(0)).alias("freed_bytes"),
    )
    sample_dirs = (
        files.filter(col("layout").isNotNull())
        .groupBy("species", "acc", "layout")
        .agg(
            *[
                F.max(when(col("file_kind") == kind, source)).alias(kind)
                for kind in SOURCE_KINDS
            ],
            *[
                F.max(
                    when(
                        (col("file_kind") == kind) & ~col("incomplete"),
                        col("modified_at"),
                    )
                ).alias(kind)
                for derived_kinds in DERIVED_KINDS_BY_SOURCE.values()
                for kind in derived_kinds
            ],
        )
    )
    deletable_sources = [
        when(
            forall(
                array(*derived_kinds), lambda mtime: mtime >= col(kind)["modified_at"]
            ),
            col(kind),
        )
        for kind, derived_kinds in DERIVED_KINDS_BY_SOURCE.items()
    ]
    return (
        sample_dirs.join(
            entries.select("species", "acc").distinct(), ["species", "acc"]
        )
        .filter(lit(str(keep_source).lower() not in TRUTHY_VALUES))
        .select("species", "acc", inline(array_compact(array(*deletable_sources))))
        .select("file_path", "species", "acc", "file_kind", "freed_bytes")
    )


def layout_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the migration of complete files from the flat layout to the species tree layout.

    Files with a complete target of the same size are skipped, so an interrupted migration can resume.
    """
    artifacts = read_table(spark, data_dir, "artifacts")
    path_cols = [col(name) for name in ("file_kind", "species", "acc", "lineage")]
    sources = (
        classify_paths(
            artifacts.filter(
                col("file_path").startswith(LAYOUTS["flat"]["top"]) & ~col("incomplete")
            )
        )
        .filter(col("file_kind") != "other")
        .select(
            col("file_path").alias("source_path"),
            layout_path("tree", *path_cols).alias("target_path"),
            "file_kind",
            "size_bytes",
        )
    )
    targets = artifacts.filter(
        col("file_path").startswith(LAYOUTS["tree"]["top"])
    ).select(
        col("file_path").alias("target_path"),
        col("size_bytes").alias("target_bytes"),
        "incomplete",
    )
    action = (
        when(col("incomplete").isNull(), "copy")
        .when(~col("incomplete") & (col("target_bytes") == col("size_bytes")), "skip")
        .otherwise("replace")
    )
    return sources.join(targets, "target_path", "left").select(
        "source_path", "target_path", "file_kind", "size_bytes", action.alias("action")
    )
