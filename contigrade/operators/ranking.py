"""Compare assemblies by their reported QC metrics: best assembly per species, outliers and quality tiers."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    map_from_arrays,
    min_by,
    stddev_pop,
    struct,
    try_divide,
)

from contigrade.functions.skew import salted_lookup, add_row_numbers
from contigrade.functions.text import parse_number
from contigrade.scratch import checkpoint_dataframe
from contigrade.settings import LINEAGES
from contigrade.sources.manifest import parse_manifest_entries
from contigrade.sources.results import (
    extract_completeness_score,
    get_latest_versions,
    extract_metric_text,
)
from contigrade.sources.store import read_table


def _get_sample_metrics(
    entries: DataFrame, qc_files: DataFrame, lineage: str
) -> DataFrame:
    """Return each sample's reported ``n50_bp``, ``contigs`` and ``complete_pct`` as numbers, or null if missing."""
    sample_keys = ["species", "acc"]
    file_text = col("file_text")
    metrics = get_latest_versions(qc_files.filter(col("kind") == "metrics")).select(
        *sample_keys,
        parse_number(extract_metric_text(file_text, "N50")).alias("n50_bp"),
        parse_number(extract_metric_text(file_text, "# contigs")).alias("contigs"),
    )
    summaries = qc_files.filter(
        (col("kind") == "completeness") & (col("lineage") == lineage)
    )
    scores = get_latest_versions(summaries).select(
        *sample_keys, extract_completeness_score(file_text, "c").alias("complete_pct")
    )
    return (
        entries.select(*sample_keys)
        .distinct()
        .join(metrics, sample_keys, "left")
        .join(scores, sample_keys, "left")
    )


def best_assembly_per_species(
    spark: SparkSession, data_dir: str, lineage: str = LINEAGES[0]
) -> DataFrame:
    """Select the most complete assembly for each species, breaking ties by highest N50, then lowest accession."""
    entries = parse_manifest_entries(read_table(spark, data_dir, "manifest_lines"))
    qc_files = read_table(spark, data_dir, "qc_files")
    completeness = col("complete_pct")
    n50 = col("n50_bp")
    sort_key = struct(completeness.isNull(), -completeness, n50.isNull(), -n50, "acc")
    return (
        _get_sample_metrics(entries, qc_files, lineage)
        .groupBy("species")
        .agg(
            min_by(struct("acc", completeness, n50), sort_key).alias("best"),
            count("*").alias("candidates"),
        )
        .select("species", "best.*", "candidates")
    )


def _with_median(
    df: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the exact median of ``value_col`` for each group, dropping groups with fewer than three rows.

    Spark's built-in median collects all values for a key in one buffer. Ranking them instead distributes a
    skewed key, such as a heavily sequenced species, across many tasks.
    """
    group_sizes = (
        df.groupBy(*keys).agg(count("*").alias("size")).filter(col("size") >= 3)
    )
    midpoint = (col("size") + 1) / 2
    median_ranks = group_sizes.select(
        *keys, explode(array(floor(midpoint), ceil(midpoint))).alias("rank")
    )
    medians = (
        add_row_numbers(df, keys, [value_col, "acc"], "rank")
        .join(median_ranks, [*keys, "rank"])
        .groupBy(*keys)
        .agg(avg(value_col).alias(output_col))
    )
    return salted_lookup(df, medians, keys, salt_by="acc")


def metric_outliers(
    spark: SparkSession,
    data_dir: str,
    metric_names: Sequence[str] = ("Total length", "GC (%)"),
    max_z: float = 3.5,
) -> DataFrame:
    """Flag assemblies whose size or GC content is an outlier within their species.

    Uses the modified z-score of Iglewicz and Hoaglin, which is based on the median and the median absolute
    deviation (``mad``), so outliers are not masked by their own effect on the dispersion estimate.
    """
    entries = parse_manifest_entries(read_table(spark, data_dir, "manifest_lines"))
    qc_files = read_table(spark, data_dir, "qc_files")
    group_keys = ["species", "metric_name"]

    parsed_values = array(
        *[
            parse_number(extract_metric_text(col("file_text"), name))
            for name in metric_names
        ]
    )
    metric_map = map_from_arrays(lit(list(metric_names)), parsed_values)
    metrics = checkpoint_dataframe(
        get_latest_versions(qc_files.filter(col("kind") == "metrics"))
        .join(entries, ["species", "acc"], "left_semi")
        .select(
            "species", "acc", explode(metric_map).alias("metric_name", "metric_value")
        )
        .filter(col("metric_value").isNotNull())
    )
    residual = col("metric_value") - col("species_median")
    deviations = _with_median(
        metrics, group_keys, "metric_value", "species_median"
    ).withColumn("deviation", F.abs(residual))
    robust_z = try_divide(0.6745 * residual, col("mad"))
    return _with_median(deviations, group_keys, "deviation", "mad").select(
        "species",
        "acc",
        "metric_name",
        "metric_value",
        "species_median",
        "mad",
        robust_z.alias("robust_z"),
        coalesce(F.abs(robust_z) > max_z, lit(False)).alias("outlier"),
    )


def assembly_quality_tiers(
    spark: SparkSession, data_dir: str, lineage: str = LINEAGES[0], num_tiers: int = 3
) -> DataFrame:
    """Cluster assemblies into quality tiers using k-means on standardised contiguity and completeness features.

    Tier 1 has the highest mean N50. Samples missing any of the three features are dropped.
    """
    entries = parse_manifest_entries(read_table(spark, data_dir, "manifest_lines"))
    qc_files = read_table(spark, data_dir, "qc_files")
    feature_cols = ["log_n50", "log_contigs", "complete_pct"]

    # Sort so that the seeded initialisation, and therefore the tiers, do not depend on input order.
    assemblies = checkpoint_dataframe(
        _get_sample_metrics(entries, qc_files, lineage)
        .withColumns({"log_n50": log10("n50_bp"), "log_contigs": log10("contigs")})
        .select("species", "acc", *feature_cols)
        .orderBy("species", "acc")
    ).dropna()
    feature_stats = assemblies.agg(
        *[
            struct(F.min(name) < F.max(name), avg(name), stddev_pop(name)).alias(name)
            for name in feature_cols
        ]
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (has_variance, mean, stddev) in feature_stats.asDict().items()
        if has_variance
    ]
    if not scaled_features:
        return assemblies.withColumn("tier", lit(1))

    training_data = assemblies.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # Only the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(k=num_tiers, initSteps=4, maxIter=200, tol=1e-9, solver="row")
    # K-means can converge to a poor local optimum, so fit with two seeds and keep the lower-cost model.
    candidate_models = [kmeans.setSeed(seed).fit(training_data) for seed in (1, 2)]
    best_model = min(candidate_models, key=lambda model: model.summary.trainingCost)

    centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    tier_by_cluster = [
        1 + sum(other > centroid for other in centroids) for centroid in centroids
    ]
    return best_model.transform(training_data).select(
        "species",
        "acc",
        *feature_cols,
        lit(tier_by_cluster)[col("prediction")].alias("tier"),
    )
