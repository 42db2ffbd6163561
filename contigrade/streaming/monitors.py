"""Streaming jobs that incrementally update tables while a pipeline run is still writing its files.

Each job streams Parquet files from a landing folder, processes all new input, and returns its stored table.
Calling it again with the same ``store_dir``, on a schedule or after a crash, resumes from the checkpoint.
Files can arrive days late or more than once, and none may be dropped, so there are no watermarks. To keep
state small, file contents are parsed into a few metrics before any stateful operation. State is stored in
RocksDB, so it can exceed executor memory.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    lag,
    length,
    lit,
    make_dt_interval,
    max_by,
    octet_length,
    regexp_replace,
    sequence,
    size,
    struct,
    try_divide,
    unix_date,
    when,
)

from contigrade.functions.text import count_letters, trim_whitespace
from contigrade.settings import CO2_G_PER_KWH, LINEAGES, WATTS_PER_CORE
from contigrade.sources.files import task_filesystem
from contigrade.sources.results import (
    extract_completeness_score,
    build_lineage_labels,
    extract_metric_text,
    parse_benchmarks,
)
from contigrade.streaming.upsert_log import UpsertLog

FASTA_LINES_SCHEMA = "acc string, line_no long, line_text string"
QC_FILES_SCHEMA = (
    "file_id long, species string, acc string, kind string, lineage string, "
    "written_at timestamp_ntz, arrived_at timestamp_ntz, file_text string"
)
BENCHMARK_FILES_SCHEMA = (
    "file_id long, species string, acc string, rule_name string, lineage string, "
    "written_at timestamp_ntz, arrived_at timestamp_ntz, file_text string"
)
FILES_PER_BATCH = 1000
# Maps each kind of result file to the rule that produces it.
RULE_BY_KIND = {"metrics": "quast", "annotation": "gaqet", "completeness": "busco"}


def stream_base_composition(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain line, header and base counts per assembly from FASTA lines that arrive in any order."""
    lines = (
        spark.readStream.schema(FASTA_LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )

    bases = col("bases")
    gc_bases = F.sum(count_letters(bases, "GCgc"))
    at_bases = F.sum(count_letters(bases, "ATat"))
    composition = (
        lines.withColumn("text", trim_whitespace(col("line_text")))
        .withColumn("is_header", col("text").startswith(">"))
        .withColumn("bases", when(col("is_header"), "").otherwise(col("text")))
        .groupBy("acc")
        .agg(
            count("*").alias("line_count"),
            count_if("is_header").alias("headers"),
            F.sum(length(bases)).alias("total_bp"),
            F.sum(count_letters(bases, "Nn")).alias("n_bases"),
            F.sum(
                octet_length(bases) - octet_length(regexp_replace(bases, "[a-z]+", ""))
            ).alias("masked_bases"),
            try_divide(100 * gc_bases, gc_bases + at_bases).alias("gc_pct"),
        )
    )
    return UpsertLog(composition, ["acc"], store_dir).catch_up()


def stream_report_board(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    lineages: Sequence[str] = LINEAGES,
) -> DataFrame:
    """Maintain a live assembly report, one row per sample, as result files arrive or are replaced.

    Each metric comes from its latest source file by ``written_at`` and ``file_id``. Late-arriving older versions
    and duplicates therefore have no effect, while a newer placeholder file clears the metric.
    """
    files = (
        spark.readStream.schema(QC_FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )

    text = col("file_text")
    is_metrics = col("kind") == "metrics"
    metrics = {
        "total_length_bp": (is_metrics, extract_metric_text(text, "Total length")),
        "n50_bp": (is_metrics, extract_metric_text(text, "N50")),
    }
    for lineage, label in build_lineage_labels(lineages).items():
        is_summary = (col("kind") == "completeness") & (col("lineage") == lineage)
        metrics[f"{label}_c"] = (is_summary, extract_completeness_score(text, "c"))

    report = files.groupBy("species", "acc").agg(
        *[
            max_by(metric, when(is_source_file, struct("written_at", "file_id"))).alias(
                name
            )
            for name, (is_source_file, metric) in metrics.items()
        ],
        F.max("written_at").alias("last_written_at"),
    )
    return UpsertLog(report, ["species", "acc"], store_dir).catch_up()


def stream_sample_readiness(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    lineages: Sequence[str] = LINEAGES,
) -> DataFrame:
    """Track the pending QC results of each sample.

    Once all have arrived, one row is appended to ``store_dir/notices`` to signal that the sample can be archived.
    """
    files = (
        spark.readStream.schema(QC_FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )

    result_filters = {kind: col("kind") == kind for kind in ("annotation", "metrics")}
    result_filters.update(
        {
            name: (col("kind") == "completeness") & (col("lineage") == name)
            for name in lineages
        }
    )
    arrival_times = {
        name: F.min(when(result_filters[name], col("arrived_at")))
        for name in sorted(result_filters)
    }
    waiting_for = concat_ws(
        ",",
        *[
            when(arrived_at.isNull(), name)
            for name, arrived_at in arrival_times.items()
        ],
    )
    readiness = files.groupBy("species", "acc").agg(
        size(array_compact(array(*arrival_times.values()))).alias("results_in"),
        waiting_for.alias("waiting_for"),
        when(waiting_for == "", greatest(*arrival_times.values())).alias("ready_at"),
    )

    notices_dir = f"{store_dir}/notices"
    filesystem, notices_path = task_filesystem(spark, notices_dir)
    filesystem.create_dir(notices_path)

    # The anti-join against existing notices keeps this idempotent across sample reruns and replayed batches.
    def send_notices(batch_df: DataFrame) -> None:
        sent = spark.read.schema("species string, acc string").parquet(notices_dir)
        newly_ready = batch_df.filter(col("ready_at").isNotNull()).join(
            sent, ["species", "acc"], "left_anti"
        )
        newly_ready.select("species", "acc", "ready_at").write.mode("append").parquet(
            notices_dir
        )

    return UpsertLog(readiness, ["species", "acc"], store_dir).catch_up(
        on_change=send_notices
    )


def stream_unconfirmed_results(
    spark: SparkSession,
    results_dir: str,
    benchmarks_dir: str,
    store_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join result files to their jobs' benchmark files to detect results from jobs that never finished.

    A job writes both files within a minute. Each result is stored immediately as unconfirmed, then again for every
    match from the stream-stream join, regardless of arrival order. The match with the lowest benchmark file ID is kept.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    qc_files = reader.schema(QC_FILES_SCHEMA).parquet(results_dir)
    benchmark_files = reader.schema(BENCHMARK_FILES_SCHEMA).parquet(benchmarks_dir)

    # Include the minute in the join key, so a job with many reruns is only compared with runs close in time.
    day = unix_date(col("written_at").cast("date")).cast("long")
    minute = (day * 24 + F.hour("written_at")) * 60 + F.minute("written_at")
    job_lineage = (
        when(col("rule_name") == "busco", col("lineage"))
        .otherwise("")
        .alias("job_lineage")
    )
    rule_name = create_map(
        *[lit(name) for pair in RULE_BY_KIND.items() for name in pair]
    )[col("kind")]
    results = qc_files.withColumn("rule_name", rule_name).select(
        "file_id",
        "species",
        "acc",
        "kind",
        "rule_name",
        job_lineage,
        "written_at",
        minute.alias("minute"),
    )
    benchmarks = (
        benchmark_files.drop("file_text")
        .dropDuplicates(["file_id"])
        .select(
            col("file_id").alias("benchmark_file_id"),
            "species",
            "acc",
            "rule_name",
            job_lineage,
            col("written_at").alias("ended_at"),
            explode(sequence(minute - 1, minute + 1)).alias("minute"),
        )
    )
    matches = results.join(
        benchmarks, ["species", "acc", "rule_name", "job_lineage", "minute"]
    ).filter(
        F.abs(col("written_at") - col("ended_at")) <= make_dt_interval(mins=lit(1))
    )

    result_keys = ["file_id", "species", "acc", "kind"]
    confirmations = matches.select(*result_keys, "benchmark_file_id")
    updates = confirmations.unionByName(
        results.select(*result_keys), allowMissingColumns=True
    )
    first_match_rank = struct(bitwise_not("benchmark_file_id"))
    table = UpsertLog(updates, result_keys, store_dir, rank=first_match_rank).catch_up(
        mode="append"
    )
    return table.withColumn("confirmed", col("benchmark_file_id").isNotNull())


def stream_usage_daily(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    watts_per_core: float = WATTS_PER_CORE,
    co2_g_per_kwh: float = CO2_G_PER_KWH,
) -> DataFrame:
    """Maintain daily compute and CO2 totals per rule. Files are deduplicated, but reruns count as they use energy."""
    files = (
        spark.readStream.schema(BENCHMARK_FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )

    daily_usage = (
        parse_benchmarks(files)
        .select(
            "file_id",
            col("written_at").cast("date").alias("run_date"),
            "rule_name",
            "jobs",
            "cpu_s",
            "wall_s",
        )
        .dropDuplicates(["file_id"])
        .groupBy("run_date", "rule_name")
        .agg(
            count("*").alias("files"),
            *[F.sum(name).alias(name) for name in ("jobs", "cpu_s", "wall_s")],
        )
        .withColumn(
            "co2_g", col("cpu_s") / 3600 * watts_per_core / 1000 * co2_g_per_kwh
        )
    )
    return UpsertLog(daily_usage, ["run_date", "rule_name"], store_dir).catch_up()


def stream_work_sessions(
    spark: SparkSession,
    landing_dir: str,
    store_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    gap_hours: int = 6,
) -> DataFrame:
    """Sessionize each sample's finished jobs, starting a new session after a gap longer than ``gap_hours``.

    The stream aggregates into tumbling windows (slots) of ``gap_hours``, so a slot never spans two sessions.
    Nearby slots are merged into sessions at read time. A late file that bridges two sessions therefore
    updates one stored row, and no retractions are needed.
    """
    files = (
        spark.readStream.schema(BENCHMARK_FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )

    hour = unix_date(col("written_at").cast("date")) * 24 + F.hour("written_at")
    slots = (
        parse_benchmarks(files)
        .select("file_id", "species", "acc", "written_at", "cpu_s")
        .dropDuplicates(["file_id"])
        .groupBy("species", "acc", floor(hour / gap_hours).alias("slot"))
        .agg(
            F.min("written_at").alias("first_written_at"),
            F.max("written_at").alias("last_written_at"),
            count("*").alias("files"),
            F.sum("cpu_s").alias("cpu_s"),
        )
    )
    stored_slots = UpsertLog(slots, ["species", "acc", "slot"], store_dir).catch_up()

    sample_window = Window.partitionBy("species", "acc").orderBy("slot")
    gap = col("first_written_at") - lag("last_written_at").over(sample_window)
    return (
        stored_slots.withColumn(
            "after_pause", gap > make_dt_interval(hours=lit(gap_hours))
        )
        .withColumn("session_no", count_if("after_pause").over(sample_window))
        .groupBy("species", "acc", "session_no")
        .agg(
            F.min("first_written_at").alias("first_written_at"),
            F.max("last_written_at").alias("last_written_at"),
            F.sum("files").alias("files"),
            F.sum("cpu_s").alias("cpu_s"),
        )
        .drop("session_no")
    )
