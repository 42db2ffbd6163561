"""Parsing and validation of the accession manifest, and resolution of each accession's taxid and ID prefix.

An entry is a line of tab-separated fields: species, accession, and optionally a taxid and a prefix for
renamed sequence IDs. A sample is a distinct (species, accession) pair. Taxid and prefix are keyed by
accession only, so the values from an accession's last entry apply to all its entries.
"""

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    explode,
    format_string,
    get,
    lit,
    pandas_udf,
    row_number,
    split,
    struct,
    when,
)

from contigrade.functions.skew import salted_lookup
from contigrade.functions.text import trim_whitespace
from contigrade.scratch import new_work_dir
from contigrade.settings import DEFAULT_PREFIX
from contigrade.sources.files import read_text_file
from contigrade.sources.store import read_table

# Matches the manifest's marker for a missing value.
NA_PATTERN = r"(?i)\A[ \t\r\n]*NA[ \t\r\n]*\z"


def read_manifest(spark: SparkSession, manifest_file: str) -> DataFrame:
    """Read a manifest from a text file, as ``line_no`` (1-based) and ``line_text``."""
    return read_text_file(spark, manifest_file)


def _parse_data_lines(manifest_lines: DataFrame) -> DataFrame:
    """Split lines into fields, skipping blank lines and comments. ``acc`` is null if a line has only one field."""
    taxid = trim_whitespace(get("fields", 2))
    prefix = get("fields", 3)
    return (
        manifest_lines.where(col("line_text").rlike(r"\A[ \t\r\n]*[^# \t\r\n]"))
        .withColumn("fields", split(trim_whitespace(col("line_text")), "\t"))
        .select(
            "line_no",
            "line_text",
            get("fields", 0).alias("species"),
            get("fields", 1).alias("acc"),
            when((taxid != "") & ~taxid.rlike(NA_PATTERN), taxid).alias("stated_taxid"),
            when(~prefix.rlike(NA_PATTERN), prefix).alias("stated_prefix"),
        )
    )


def parse_manifest_entries(manifest_lines: DataFrame) -> DataFrame:
    """Return one row per entry: ``line_no``, ``species``, ``acc``, ``stated_taxid`` and ``stated_prefix``."""
    return (
        _parse_data_lines(manifest_lines)
        .where(col("acc").isNotNull())
        .drop("line_text")
    )


def get_latest_entries(
    entries: DataFrame, default_prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Return the last entry for each accession, with ``prefix`` falling back to ``default_prefix``."""
    prefix = coalesce("stated_prefix", lit(default_prefix)).alias("prefix")
    return (
        entries.groupBy("acc")
        .agg(F.max(struct("line_no", "species", "stated_taxid", prefix)).alias("last"))
        .select("acc", "last.species", "last.stated_taxid", "last.prefix")
    )


def parse_taxonomy_files(taxonomy_files: DataFrame) -> DataFrame:
    """Extract the top-level ``taxid`` from each species' JSON file, as ``species``, ``status`` and ``filed_taxid``.

    Spark's JSON functions ignore trailing text after the first value and can't distinguish ``7.5`` from ``"7.5"``,
    so these small files go through a strict parser.
    """

    @pandas_udf("status string, filed_taxid string")
    def parse_taxids(file_texts: pd.Series) -> pd.DataFrame:
        def reject_constant(constant: str) -> None:
            raise ValueError(f"{constant} is not JSON")

        def parse_file(file_text: str) -> tuple[str, str | None]:
            try:
                document = json.loads(
                    file_text, parse_int=str, parse_constant=reject_constant
                )
            except (ValueError, RecursionError):
                return "unreadable", None
            if not isinstance(document, dict):
                return "unreadable", None
            taxid = document.get("taxid")
            if isinstance(taxid, str) and taxid:
                return "ok", taxid.encode(errors="replace").decode()
            return "no_taxid", None

        return pd.DataFrame(
            [parse_file(text) for text in file_texts], columns=["status", "filed_taxid"]
        )

    return (
        taxonomy_files.where(col("file_text") != "")
        .select("species", parse_taxids("file_text").alias("file"))
        .select("species", "file.*")
    )


def resolve_accessions(
    entries: DataFrame, taxonomy_files: DataFrame, default_prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Resolve each accession's ``taxid``, ``taxid_source`` and ``prefix``, with the taxonomy files as fallback."""
    with_taxonomy = salted_lookup(
        get_latest_entries(entries, default_prefix),
        parse_taxonomy_files(taxonomy_files).drop("status"),
        ["species"],
        salt_by="acc",
        how="left",
    )
    return with_taxonomy.select(
        "acc",
        coalesce("stated_taxid", "filed_taxid", lit("")).alias("taxid"),
        when(col("stated_taxid").isNotNull(), "manifest")
        .when(col("filed_taxid").isNotNull(), "taxonomy")
        .otherwise("none")
        .alias("taxid_source"),
        "prefix",
    )


def validate_manifest(manifest_lines: DataFrame) -> DataFrame:
    """Return one row per line and failed check: ``line_no``, ``problem`` and ``line_text``."""
    lines = _parse_data_lines(manifest_lines)
    samples = (
        parse_manifest_entries(manifest_lines)
        .groupBy("species", "acc")
        .agg(F.min("line_no").alias("sample_line"))
    )
    # From the line where an accession's second species first appears, every entry conflicts with an earlier one.
    # Spark also applies the rank limit before the shuffle, so each task sends at most two rows per accession.
    first_conflicts = (
        samples.withColumn(
            "arrival",
            row_number().over(Window.partitionBy("acc").orderBy("sample_line")),
        )
        .where(col("arrival") == 2)
        .select("acc", col("sample_line").alias("conflict_line"))
    )
    checks = {
        "too_few_fields": col("acc").isNull(),
        "bad_species": col("acc").isNotNull() & col("species").contains(" "),
        "bad_accession": ~col("acc").rlike(r"\AGC[AF]_"),
        "bad_taxid": ~col("stated_taxid").rlike(r"\A\d+\z"),
        "repeated_entry": col("line_no") > col("sample_line"),
        "species_conflict": col("line_no") >= col("conflict_line"),
    }
    failed_checks = array_compact(
        array(*[when(failed, name) for name, failed in checks.items()])
    )
    return salted_lookup(
        lines,
        samples.join(first_conflicts, "acc", "left"),
        ["species", "acc"],
        salt_by="line_no",
        how="left",
    ).select("line_no", explode(failed_checks).alias("problem"), "line_text")


def manifest_resolve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    default_prefix: str = DEFAULT_PREFIX,
    strict: bool = False,
) -> DataFrame:
    """Enrich every entry with its accession's resolved taxid and prefix.

    Writes the ``samples`` table, and ``warnings`` for lines with only one field, usually caused by
    using spaces instead of tabs. If ``strict`` is set, any such line fails the job.
    """
    output_dir = output_dir or new_work_dir(spark, "manifest_resolve")
    manifest_lines = read_table(spark, data_dir, "manifest_lines")
    taxonomy_files = read_table(spark, data_dir, "taxonomy_files")

    single_field_lines = _parse_data_lines(manifest_lines).where(col("acc").isNull())
    warnings = single_field_lines.select(
        format_string("line %d has only one field: %s", "line_no", "species")
    )
    warnings.write.text(f"{output_dir}/warnings")
    if strict and not single_field_lines.isEmpty():
        raise ValueError(
            f"The manifest has lines with only one field; see {output_dir}/warnings"
        )

    entries = parse_manifest_entries(manifest_lines)
    resolved = entries.join(
        resolve_accessions(entries, taxonomy_files, default_prefix), "acc"
    )
    resolved.select(
        "line_no", "species", "acc", "taxid", "taxid_source", "prefix"
    ).write.parquet(f"{output_dir}/samples")
    return spark.read.parquet(f"{output_dir}/samples")


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every manifest line that would fail in a run or silently override another."""
    return validate_manifest(read_table(spark, data_dir, "manifest_lines"))


def taxonomy_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the taxid from each manifest species' taxonomy file, or the reason it is missing."""
    entries = parse_manifest_entries(read_table(spark, data_dir, "manifest_lines"))
    taxonomy_files = read_table(spark, data_dir, "taxonomy_files")
    return (
        entries.groupBy("species")
        .agg(count_distinct("acc").alias("samples"))
        .join(parse_taxonomy_files(taxonomy_files), "species", "left")
        .select(
            "species",
            "samples",
            coalesce("status", lit("no_file")).alias("status"),
            col("filed_taxid").alias("taxid"),
        )
    )
