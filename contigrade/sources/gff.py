"""Parsing of GFF3 lines into features and gene models, and the GFF3 ingestion job.

``gff_lines`` has one row per line (``acc``, ``line_no``, ``line_text``). A feature is a line of nine
tab-separated fields with a valid start and end. A gene is the first ``gene`` feature with a given ID in an
accession, and a transcript is the first ``mRNA``. Children may precede their parents and have multiple parents.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_remove,
    col,
    concat,
    element_at,
    explode,
    explode_outer,
    floor,
    get,
    inline,
    lit,
    map_from_arrays,
    min_by,
    nullif,
    regexp_extract_all,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from contigrade.functions.skew import BLOCK_LINES, running_aggregate
from contigrade.functions.text import parse_number, percent_decode, trim_whitespace
from contigrade.scratch import checkpoint_as_parquet, checkpoint_dataframe, new_work_dir
from contigrade.sources.genome_scan import scan_genome_files

FIELDS = (
    "seqid",
    "source",
    "type",
    "start",
    "end",
    "score",
    "strand",
    "phase",
    "attributes",
)
# Columns required to build gene models.
MODEL_COLUMNS = (
    "acc",
    "line_no",
    "seqid",
    "type",
    "start",
    "end",
    "strand",
    "phase",
    "id",
    "parents",
)
# Matches one attribute after its semicolon, capturing key and value without the whitespace around the pair.
ATTRIBUTE_PATTERN = r";[ \t\r\n]*+({key})=((?:[^;]*[^; \t\r\n])?)"
# Captures the accession from a GFF3 file path.
GFF_FILE_PATTERN = r"([^/]+)\.gff3?(?:\.gz)?\z"


def _extract_attribute(key: str) -> Column:
    """Return the value of the last ``key=value`` pair with this key, or an empty string if there is none."""
    pairs = concat(lit(f";{key}=;"), "attributes")
    return element_at(
        regexp_extract_all(pairs, lit(ATTRIBUTE_PATTERN.format(key=key)), 2), -1
    )


def parse_gff_lines(gff_lines: DataFrame) -> DataFrame:
    """Add the trimmed ``text``, the nine fields, ``id`` and ``parents`` to every line.

    The fields are only meaningful where ``is_feature`` is true. ``flaw`` holds the validation error for any line
    that is not a feature, a blank line or a comment.
    """
    # Wrap these in generators so each line is trimmed, split and has its span parsed only once. With a plain
    # projection, Spark would inline the expressions into every downstream filter predicate.
    text_generator = explode(array(trim_whitespace(col("line_text"))))
    fields_generator = explode(array(split("text", "\t")))
    field_columns = {name: get("fields", index) for index, name in enumerate(FIELDS)}
    span = [field_columns.pop("start"), field_columns.pop("end")]
    positions = [
        when(digits.rlike(r"\A\d{1,12}\z"), digits.try_cast("long")) for digits in span
    ]
    span_generator = inline(array(struct(*positions)))

    is_data = (col("text") != "") & ~col("text").startswith("#")
    validation_error = (
        when(size("fields") != len(FIELDS), "not nine fields")
        .when(
            col("start").isNull() | col("end").isNull(), "start or end is no position"
        )
        .when(~col("start").between(1, col("end")), "start is 0 or after the end")
    )
    return (
        gff_lines.withColumn("text", text_generator)
        .withColumn("fields", fields_generator)
        .select("*", span_generator.alias("start", "end"))
        .withColumns(field_columns)
        .withColumns(
            {
                "flaw": when(is_data, validation_error),
                "is_feature": is_data & validation_error.isNull(),
                "id": nullif(_extract_attribute("ID"), lit("")),
                "parents": array_remove(
                    array_distinct(split(_extract_attribute("Parent"), ",")), ""
                ),
            }
        )
        .drop("fields")
    )


def extract_gff_features(gff_lines: DataFrame, *types: str) -> DataFrame:
    """Return the features, optionally filtered by type. Other types are dropped during the scan, before parsing.

    This function and those built on it also accept the output of :func:`materialize_features` instead of raw lines.
    """
    if "line_text" not in gff_lines.columns:
        return gff_lines.filter(col("type").isin(*types)) if types else gff_lines
    if not types:
        return parse_gff_lines(gff_lines).filter(col("is_feature"))
    contains_type = reduce(
        or_, [col("line_text").contains(f"\t{name}\t") for name in types]
    )
    return parse_gff_lines(gff_lines.filter(contains_type)).filter(
        col("is_feature") & col("type").isin(*types)
    )


def materialize_features(gff_lines: DataFrame) -> DataFrame:
    """Parse the lines once and checkpoint the ``MODEL_COLUMNS`` as Parquet, for jobs that make multiple passes."""
    return checkpoint_as_parquet(
        extract_gff_features(gff_lines).select(*MODEL_COLUMNS), "gff_features"
    )


def deduplicate_features_by_id(
    gff_lines: DataFrame, feature_type: str, id_column: str
) -> DataFrame:
    """Return the genes (type ``gene``) or transcripts (type ``mRNA``), keeping the first line per accession and ID."""
    return (
        extract_gff_features(gff_lines, feature_type)
        .filter(col("id").isNotNull())
        .groupBy("acc", col("id").alias(id_column))
        .agg(
            F.min(
                struct("line_no", "seqid", "start", "end", "strand", "parents")
            ).alias("first")
        )
        .select("acc", id_column, "first.*")
    )


def get_transcript_children(gff_lines: DataFrame, *types: str) -> DataFrame:
    """Return child features of the given types for each parent ``transcript_id``, deduplicated by type and span.

    ``phase`` comes from the span's first line: the number of bases (0, 1 or 2) before the first complete codon.
    """
    phase = when(col("phase") == "1", 1).when(col("phase") == "2", 2).otherwise(0)
    return (
        extract_gff_features(gff_lines, *types)
        .withColumn("transcript_id", explode_outer("parents"))
        .filter(col("transcript_id").isNotNull())
        .groupBy("acc", "transcript_id", "type", "start", "end")
        .agg(min_by(phase, "line_no").alias("phase"))
    )


def ingest_gff3(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    acc_pattern: str = GFF_FILE_PATTERN,
) -> DataFrame:
    """Read the GFF3 files under ``source_dir`` into a typed table of features.

    Writes ``features`` (with all attributes as a map), ``quarantine`` (malformed lines with a reason) and
    ``warnings`` (skipped files). Returns the features without the attribute map.
    """
    output_dir = output_dir or new_work_dir(spark, "gff3_ingest")
    scan = scan_genome_files(spark, source_dir, GFF_FILE_PATTERN, acc_pattern)
    scan.warnings.write.text(f"{output_dir}/warnings")

    parsed = parse_gff_lines(checkpoint_dataframe(scan.lines()))
    malformed = parsed.filter(col("flaw").isNotNull())
    malformed.select("acc", "line_text", col("flaw").alias("reason")).write.parquet(
        f"{output_dir}/quarantine"
    )

    numbered = running_aggregate(
        parsed.filter(col("is_feature")).select("acc", "line_no", *FIELDS),
        keys=["acc"],
        block=floor(col("line_no") / BLOCK_LINES),
        order=["line_no"],
        values={"feature_no": lit(1)},
    )
    pairs = concat(lit(";"), "attributes")
    pair_pattern = lit(ATTRIBUTE_PATTERN.format(key="[^;=]*"))

    def get_last_value(key: Column) -> Column:
        return element_at("values", -array_position(reverse("keys"), key).cast("int"))

    distinct_keys = array_distinct("keys")
    features = (
        numbered.withColumn("keys", regexp_extract_all(pairs, pair_pattern, 1))
        .withColumn("values", regexp_extract_all(pairs, pair_pattern, 2))
        .withColumn(
            "attributes",
            map_from_arrays(distinct_keys, transform(distinct_keys, get_last_value)),
        )
        .select(
            "acc",
            "feature_no",
            "seqid",
            nullif("source", lit(".")).alias("source_name"),
            col("type").alias("feature_type"),
            col("start").alias("start_pos"),
            col("end").alias("end_pos"),
            parse_number(col("score")).alias("score"),
            nullif("strand", lit(".")).alias("strand"),
            when(col("phase").isin("0", "1", "2"), col("phase").try_cast("int")).alias(
                "phase"
            ),
            nullif(col("attributes")["ID"], lit("")).alias("feature_id"),
            nullif(col("attributes")["Parent"], lit("")).alias("parent_ids"),
            percent_decode(col("attributes")["Note"]).alias("note"),
            size("attributes").alias("attribute_count"),
            "attributes",
        )
    )
    features.write.parquet(f"{output_dir}/features")
    return spark.read.parquet(f"{output_dir}/features").drop("attributes")
