"""Test that metered CPU time excludes idle time and concurrent jobs."""

import time
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2

from contigrade.metering import Usage, metered, track_cpu_time


def hash_numbers(spark, count: int) -> Usage:
    with metered(spark) as usage:
        spark.range(count, numPartitions=2).select(
            F.max(crc32(sha2(col("id").cast("string"), 512)))
        ).collect()
    return usage


def test_usage_excludes_concurrent_jobs(spark):
    hash_numbers(spark, 100_000)
    baseline_usage = hash_numbers(spark, 300_000)
    with ThreadPoolExecutor() as pool:
        background_job = pool.submit(hash_numbers, spark, 2_400_000)
        concurrent_usage = hash_numbers(spark, 300_000)
    assert (concurrent_usage.jobs, concurrent_usage.input_rows) == (
        baseline_usage.jobs,
        300_000,
    )
    assert (
        baseline_usage.cpu_s / 2
        < concurrent_usage.cpu_s
        < baseline_usage.cpu_s * 2
        < background_job.result().cpu_s
    )


def test_python_worker_cpu_time_includes_compute_and_excludes_sleep(spark):
    def measure_usage(compute_s: float, sleep_s: float) -> Usage:
        def simulate_work(batches):
            time.sleep(sleep_s)
            deadline = time.process_time() + compute_s
            while time.process_time() < deadline:
                continue
            yield from batches

        with metered(spark) as outer_usage, metered(spark) as usage:
            spark.range(2, numPartitions=2).mapInArrow(
                track_cpu_time(simulate_work), "id long"
            ).collect()
        assert outer_usage.cpu_s >= usage.cpu_s
        return usage

    assert measure_usage(1, 0).cpu_s > 2
    idle_usage = measure_usage(0, 2)
    assert idle_usage.wall_s > 2 and idle_usage.cpu_s < 1
