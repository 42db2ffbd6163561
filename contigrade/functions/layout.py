"""Build and parse sample file paths for the two directory layouts of a run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    format_string,
    inline,
    lit,
    regexp_extract,
    struct,
    substr,
    substring_index,
    try_url_decode,
    url_encode,
    when,
)

# Path templates for each layout. {s}, {a}, {l} and {r} stand for species, accession, lineage and rule.
LAYOUTS = {
    "flat": {
        "top": "run/results",
        "sample": "run/results/{s}/{a}/",
        "genome": "genome",
        "features": "genome",
        "assembly_qc": "AssemblyQC",
        "annotation_qc": "AnnotationQC/gaqet",
        "benchmark": "run/benchmarks/{r}/{s}/{a}.tsv",
        "lineage_benchmark": "run/benchmarks/{r}/{s}/{a}/{l}.tsv",
    },
    "tree": {
        "top": "BySpecies",
        "sample": "BySpecies/{s}/01_Genomes/{a}/",
        "genome": "00_SourceFiles",
        "features": "03_Annotations/01_Gene_model_annotations/00_NCBI_RefSeq",
        "assembly_qc": "01_Assembly_QC",
        "annotation_qc": "03_Annotations/01_Gene_model_annotations/00_NCBI_RefSeq",
        "benchmark": "BySpecies/{s}/01_Genomes/{a}/02_WorkingFiles/benchmarks/{r}.tsv",
        "lineage_benchmark": "BySpecies/{s}/01_Genomes/{a}/02_WorkingFiles/benchmarks/{r}_{l}.tsv",
    },
}

# Maps each file kind to its directory key and filename template.
FILE_KINDS = {
    "source_fasta": ("genome", "{a}.fna"),
    "source_gff": ("genome", "{a}.gff3"),
    "fasta": ("genome", "{s}_{a}_asb.fasta"),
    "id_map": ("genome", "{s}_{a}_asb.equiv_seqID.txt"),
    "gff": ("features", "{s}_{a}_asb.gff3"),
    "metrics": ("assembly_qc", "quast/report.tsv"),
    "stats": ("assembly_qc", "assembly_stats/stats.txt"),
    "completeness": ("assembly_qc", "busco/{l}/{a}/short_summary.specific.{l}.{a}.txt"),
    "annotation": ("annotation_qc", "{s}_{a}_GAQET.stats.tsv"),
    "fasta_gz": ("genome", "{s}_{a}_asb.fasta.gz"),
    "gff_gz": ("features", "{s}_{a}_asb.gff3.gz"),
}
SOURCE_KINDS = ("source_fasta", "source_gff")


def layout_path(
    layout: str, file_kind: Column, species: Column, acc: Column, lineage: Column
) -> Column:
    """Return the path of a sample's file of the given kind, relative to the output root."""
    dirs = LAYOUTS[layout]
    paths = []
    for kind, (dir_key, filename) in FILE_KINDS.items():
        template = f"{dirs['sample']}{dirs[dir_key]}/{filename}".format(
            s="%1$s", a="%2$s", l="%3$s"
        )
        paths.append(
            when(file_kind == kind, format_string(template, species, acc, lineage))
        )
    return coalesce(*paths)


def benchmark_path(
    layout: str, rule_name: Column, species: Column, acc: Column, lineage: Column
) -> Column:
    """Return a job's benchmark file path, relative to the output root. ``lineage`` is null for most rules."""
    without_lineage, with_lineage = (
        format_string(
            template.format(r="%1$s", s="%2$s", a="%3$s", l="%4$s"),
            rule_name,
            species,
            acc,
            lineage,
        )
        for template in (
            LAYOUTS[layout]["benchmark"],
            LAYOUTS[layout]["lineage_benchmark"],
        )
    )
    return when(lineage.isNull(), without_lineage).otherwise(with_lineage)


def expected_files(samples: DataFrame, lineages: Sequence[str]) -> DataFrame:
    """Explode each sample into one row per ``file_kind`` and ``lineage`` that a completed run outputs."""
    outputs = [
        struct(lit(kind).alias("file_kind"), lit(lineage).alias("lineage"))
        for kind in FILE_KINDS
        if kind not in SOURCE_KINDS
        for lineage in (lineages if kind == "completeness" else [""])
    ]
    return samples.select("*", inline(array(*outputs)))


def classify_paths(artifacts: DataFrame) -> DataFrame:
    """Add ``layout``, ``species``, ``acc``, ``file_kind`` and ``lineage`` columns parsed from ``file_path``.

    A path matches a kind only if any species and accession in the filename template agree with its sample
    directory, which the patterns enforce with backreferences. Unmatched files are classified as ``other``.
    """
    path = col("file_path")
    layout_cases = []
    species_cases = []
    acc_cases = []
    kind_cases = []
    for layout, dirs in LAYOUTS.items():
        sample_pattern = r"\A" + dirs["sample"].format(s="([^/]+)", a="([^/]+)")
        layout_cases.append(when(path.rlike(sample_pattern), layout))
        species_cases.append(
            when(col("layout") == layout, regexp_extract(path, sample_pattern, 1))
        )
        acc_cases.append(
            when(col("layout") == layout, regexp_extract(path, sample_pattern, 2))
        )
        for kind, (dir_key, filename) in FILE_KINDS.items():
            file_template = f"{dirs[dir_key]}/{filename}".replace(".", r"\.").replace(
                "{l}", "([^/]+)", 1
            )
            pattern = (
                sample_pattern + file_template.format(s=r"\1", a=r"\2", l=r"\3") + r"\z"
            )
            literal_suffix = filename.rsplit("}", 1)[-1]
            kind_cases.append(
                when(path.endswith(literal_suffix) & path.rlike(pattern), kind)
            )

    lineage_dir = substring_index(substring_index(path, "/", -3), "/", 1)
    return (
        artifacts.withColumns(
            {
                "layout": coalesce(*layout_cases),
                "file_kind": coalesce(*kind_cases, lit("other")),
            }
        )
        .withColumns({"species": coalesce(*species_cases), "acc": coalesce(*acc_cases)})
        .withColumn("lineage", when(col("file_kind") == "completeness", lineage_dir))
    )


def get_latest_files(artifacts: DataFrame) -> DataFrame:
    """Return the latest file for each sample, kind and lineage, preferring the ``tree`` layout on ties."""
    latest_file = F.max(
        struct("modified_at", "layout", "file_path", "size_bytes", "incomplete")
    )
    return (
        classify_paths(artifacts)
        .filter(col("file_kind") != "other")
        .groupBy(
            "species", "acc", "file_kind", coalesce("lineage", lit("")).alias("lineage")
        )
        .agg(latest_file.alias("file"))
        .select("species", "acc", "file_kind", "lineage", "file.*")
    )


def encode_path_name(name: Column, ascii_only: bool = False) -> Column:
    """Encode a species or accession as a safe path segment.

    Safe names are unchanged. A name that is empty, would be hidden or could allow path traversal is
    URL-encoded and prefixed with ``%``. Set ``ascii_only`` for files that Spark will read back, because a JVM
    in a non-UTF-8 locale silently skips local files with non-ASCII names.
    """
    char_class = r"\p{Print}" if ascii_only else r"\P{Cntrl}"
    is_safe = name.rlike(rf"\A(?![._%])[{char_class}&&[^/:\\]]+\z")
    return when(is_safe, name).otherwise(concat(lit("%"), url_encode(name)))


def decode_path_name(name: Column) -> Column:
    """Decode a path segment produced by :func:`encode_path_name`."""
    return coalesce(
        when(name.startswith("%"), try_url_decode(substr(name, lit(2)))), name
    )
