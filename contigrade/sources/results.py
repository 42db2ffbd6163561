"""Parsers for the small result files of QC tools and jobs: metrics, completeness summaries and TSVs.

``qc_files`` and ``benchmark_files`` hold the full version history, with one complete file per row. Each file
is parsed within its row, so parsing never requires a shuffle. Null or empty text is a placeholder left by
a skipped job.
"""

import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    try_element_at,
    when,
)

from contigrade.functions.text import parse_number

# Report metrics as (column name, name in the metrics file, report heading).
REPORT_METRICS = (
    ("total_length_bp", "Total length", "Total_length_bp"),
    ("num_contigs", "# contigs", "Num_contigs"),
    ("largest_contig_bp", "Largest contig", "Largest_contig_bp"),
    ("n50_bp", "N50", "N50_bp"),
    ("n75_bp", "N75", "N75_bp"),
    ("n90_bp", "N90", "N90_bp"),
    ("l50", "L50", "L50"),
    ("l75", "L75", "L75"),
    ("l90", "L90", "L90"),
    ("gc_pct", "GC (%)", "GC_pct"),
)
# Matches a completeness score line: percent complete, single, duplicated, fragmented and missing, out of n markers.
SCORE_LINE_PATTERN = (
    r"C:([\d.]+)%\[S:([\d.]+)%,D:([\d.]+)%\],F:([\d.]+)%,M:([\d.]+)%,n:(\d+)"
)
SCORE_NAMES = ("c", "s", "d", "f", "m", "n")
# Matches the database version suffix of a lineage name.
LINEAGE_VERSION_PATTERN = r"_odb\d+"
# TSV cell values that are treated as null.
NULL_VALUES = ("", "NA", "N/A", "NaN", "nan", "None", "NULL", "null")


def build_lineage_labels(lineages: Sequence[str]) -> dict[str, str]:
    """Map each lineage to a label for column names, dropping the version suffix unless that causes a collision."""
    base_names = {
        lineage: re.sub(LINEAGE_VERSION_PATTERN + "$", "", lineage)
        for lineage in lineages
    }
    counts = Counter(base_names.values())
    return {
        lineage: re.sub(r"\W", "_", name if counts[name] == 1 else lineage)
        for lineage, name in base_names.items()
    }


def get_latest_versions(files: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest file version for each combination of species, accession and ``extra_keys``.

    Ties are broken by the highest ``file_id``. ``file_text`` is null if the latest version is a placeholder.
    """
    file_text = nullif("file_text", lit("")).alias("file_text")
    return (
        files.groupBy("species", "acc", *extra_keys)
        .agg(F.max(struct("written_at", "file_id", file_text)).alias("version"))
        .select("species", "acc", *extra_keys, "version.*")
    )


def extract_metric_text(file_text: Column, name: str) -> Column:
    """Return a metric's raw value from its last matching line: ``NA`` if absent, null for a missing or empty file."""
    values = regexp_extract_all(
        file_text, lit(rf"(?<![^\r\n]){re.escape(name)}\t([^\t\r\n]*)"), 1
    )
    return when(file_text != "", coalesce(try_element_at(values, lit(-1)), lit("NA")))


def extract_completeness_score(text: Column, name: str) -> Column:
    """Extract one of the ``SCORE_NAMES`` from the first score line in ``text``, or null if there is none."""
    raw_score = regexp_extract(text, SCORE_LINE_PATTERN, SCORE_NAMES.index(name) + 1)
    return raw_score.try_cast("long") if name == "n" else parse_number(raw_score)


def parse_tsv(files: DataFrame) -> DataFrame:
    """Parse each file into its ``header`` and data ``rows``, as arrays of cells.

    A non-empty file with no header, or with a row longer than the header, is flagged ``unreadable``. Like a
    placeholder, it gets a null header and no rows.
    """
    lines = split(replace("file_text", lit("\r"), lit("\n")), "\n")
    cells = transform(
        F.filter(lines, lambda line: trim(line) != ""), lambda line: split(line, "\t")
    )
    max_columns = array_max(transform("lines", size))
    is_readable = coalesce(max_columns == array_size(get("lines", 0)), lit(False))
    # The single-row generator prevents Spark from re-splitting the file in every filter on its cells.
    return (
        files.withColumn("lines", explode(array(cells)))
        .withColumn("readable", is_readable)
        .withColumns(
            {
                "header": when(col("readable"), get("lines", 0)),
                "rows": when(
                    col("readable"), F.slice("lines", 2, array_size("lines"))
                ).otherwise(array()),
                "unreadable": ~col("readable")
                & coalesce(col("file_text") != "", lit(False)),
            }
        )
        .drop("lines", "readable")
    )


def get_tsv_cell(row: Column, column_name: str | Column) -> Column:
    """Return the row's value for the first ``header`` column with this name, or null if it is missing."""
    cell = get(row, (array_position("header", column_name) - 1).cast("int"))
    return when(~cell.isin(*NULL_VALUES), cell)


def parse_benchmarks(benchmark_files: DataFrame) -> DataFrame:
    """Parse benchmark TSVs and add each file's job count (``jobs``) and total ``cpu_s`` and ``wall_s``.

    Missing or non-numeric cells count as zero.
    """
    sums = {
        name: aggregate(
            "rows",
            lit(0.0),
            lambda total, row: total
            + coalesce(parse_number(get_tsv_cell(row, column)), lit(0.0)),
        )
        for name, column in (("cpu_s", "cpu_time"), ("wall_s", "s"))
    }
    return parse_tsv(benchmark_files).withColumns({"jobs": size("rows"), **sums})
