"""Scalability tests covering data skew, redundant scans, and recovery from task failures."""

import random
import re
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from contigrade.functions import bloom, skew
from contigrade.functions.graph import connected_components
from contigrade.metering import metered
from contigrade.operators.assembly import gc_window_histogram, compute_light_statistics
from contigrade.operators.proteins import splice_site_counts
from contigrade.scratch import (
    checkpoint_as_parquet,
    checkpoint_dataframe,
    checkpoint_with_metrics,
    scratch_scope,
    ensure_checkpoint_dir,
)
from contigrade.sources import files
from contigrade.sources.fasta import parse_fasta_records
from tests.helpers import read_output_lines

# Executors can't import this module, so pickle the filesystem class defined here by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.fixture
def unmerged_partitions(spark):
    """Disable automatic broadcast joins and AQE partition coalescing, which would mask data skew."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def largest_task_share(df) -> float:
    partition_sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        .task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


@pytest.mark.usefixtures("unmerged_partitions")
class TestOneKeyHoldingEverything:
    @pytest.fixture
    def rows(self, spark):
        return spark.range(2000).withColumn("key", lit("hot"))

    def test_running_sum(self, rows):
        totals_df = skew.running_aggregate(
            rows, ["key"], floor(col("id") / 10), ["id"], {"total": col("id")}
        )
        assert all(
            row.total == row.id * (row.id + 1) // 2 for row in totals_df.collect()
        )
        assert largest_task_share(totals_df) < 0.25

    def test_row_numbers_with_many_ties(self, rows):
        ranked_df = skew.add_row_numbers(rows, ["key"], [col("id") < 100, "id"], "rank")
        assert all(row.rank == (row.id - 100) % 2000 + 1 for row in ranked_df.collect())
        assert largest_task_share(ranked_df) < 0.6

    def test_lookup_too_large_to_broadcast(self, spark, rows, monkeypatch):
        monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", 10)
        monkeypatch.setattr(skew, "LOOKUP_ROWS", 10)
        lookup_df = spark.range(2).select(
            lit("hot").alias("key"), col("id").alias("found")
        )
        joined_df = skew.salted_lookup(rows, lookup_df, ["key"], salt_by="id")
        assert joined_df.count() == joined_df.distinct().count() == 4000
        assert largest_task_share(joined_df) < 0.25

    def test_left_join_on_null_key(self, rows):
        mostly_null_df = rows.withColumn("key", when(col("id") == 0, "hot"))
        right_df = rows.where(col("id") == 7).withColumnRenamed("id", "other")
        joined_df = skew.salted_join(
            mostly_null_df,
            right_df,
            ["key"],
            salt_by="id",
            rows_per_salt=10,
            how="left",
        )
        assert tuple(joined_df.agg(count("*"), F.sum("other")).first()) == (2000, 7)
        assert largest_task_share(joined_df) < 0.25

    def test_many_to_many_join(self, rows):
        right_df = rows.where(col("id") < 5).withColumnRenamed("id", "other")
        joined_df = skew.salted_join(
            rows, right_df, ["key"], salt_by="id", rows_per_salt=10
        )
        assert joined_df.count() == joined_df.distinct().count() == 10_000
        assert largest_task_share(joined_df) < 0.25


@pytest.mark.usefixtures("unmerged_partitions")
class TestLookupsPastTheBroadcastLimit:
    @pytest.fixture(autouse=True)
    def no_broadcasts(self, monkeypatch):
        monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", -1)

    @pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
    def test_unmatched_rows_are_not_shuffled(self, spark, how):
        df = spark.range(100_000).withColumn("key", nullif("id", lit(5)))
        lookup_df = spark.range(0, 100_000, 500).select(
            col("id").cast("int").alias("key"), lit("x").alias("found")
        )
        with metered(spark) as usage:
            result = skew.salted_lookup(
                df, lookup_df, ["key"], salt_by="id", how=how
            ).toArrow()
        assert (
            result.sort_by("id").to_pydict()
            == df.join(lookup_df, "key", how).toArrow().sort_by("id").to_pydict()
        )
        assert usage.shuffled_rows < 1500

    @pytest.mark.parametrize("keys", [0, 150, 1000])
    def test_bloom_filter_saturation_does_not_affect_results(
        self, spark, monkeypatch, keys
    ):
        monkeypatch.setattr(bloom, "FILTER_BLOCKS", 2)
        lookup_df = spark.range(keys).withColumn("found", lit(True))
        joined_df = skew.salted_lookup(
            spark.range(2000), lookup_df, ["id"], salt_by="id", how="left"
        )
        assert sorted(joined_df.collect()) == [
            (i, i < keys or None) for i in range(2000)
        ]

    def test_bloom_filter_false_positive_rate_is_low_at_twenty_keys_per_block(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(bloom, "FILTER_BLOCKS", 1024)
        false_positives_df, _ = bloom.split_by_bloom_filter(
            spark.range(-100_000, 0), spark.range(20_000), ["id"]
        )
        assert false_positives_df.count() < 1000


@pytest.mark.parametrize("limit", [-1, 10_000])
def test_filtered_lookups_reuse_table_size_estimate(spark, monkeypatch, limit):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", limit)
    df = spark.range(50)
    keys_df = spark.range(40).select((col("id") % 10).alias("id"))
    lookup_df, metrics = checkpoint_with_metrics(
        keys_df, size=F.sum(skew.estimate_row_bytes("id"))
    )
    assert metrics == {"size": 40 * len('{"id":0}')}

    with metered(spark) as planning_usage:
        filtered_df = skew.filter_by_keys(
            df, lookup_df.where("id < 3"), "id", metrics["size"]
        )
        joined_df = skew.salted_lookup(
            df, lookup_df.where("id = 7"), ["id"], "id", at_most_bytes=metrics["size"]
        )
    assert (planning_usage.jobs == 0) == (limit > 0)
    assert (sorted(filtered_df.collect()), joined_df.collect()) == (
        [(0,), (1,), (2,)],
        [(7,)] * 4,
    )


def test_scratch_scope_deletes_only_its_own_checkpoints(spark):
    outer_df = checkpoint_dataframe(spark.range(3))
    checkpoint_dir = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    paths_before = set(checkpoint_dir.rglob("*"))
    with pytest.raises(KeyError), scratch_scope(spark):
        assert (
            checkpoint_as_parquet(
                checkpoint_dataframe(spark.range(5)), "numbers"
            ).count()
            == 5
            and set(checkpoint_dir.rglob("*")) > paths_before
        )
        raise KeyError
    assert set(checkpoint_dir.rglob("*")) == paths_before and outer_df.count() == 3


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(900, leaf) for leaf in range(400, 500)],
        (600, 601),
        (601, 602),
        (602, 600),
    ]
    components_df = connected_components(
        spark.createDataFrame([*edges, *edges[:9], (700, 700)], "node long, other long")
    )
    expected = (
        dict.fromkeys(range(1, 300), 0)
        | dict.fromkeys([*range(401, 500), 900], 400)
        | {601: 600, 602: 600}
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())


def test_contig_statistics_scan_once_without_shuffling_sequences(
    spark, given_dir, capsys
):
    compute_light_statistics(
        parse_fasta_records(spark.read.parquet(f"{given_dir}/fasta_lines.parquet"))
    ).explain("formatted")
    plan = capsys.readouterr().out
    shuffled_columns = " ".join(re.findall(r"\) Exchange\nInput.*", plan))
    assert len(re.findall(r"\) Scan parquet", plan)) == 1 and "Join" not in plan
    assert "length_bp" in shuffled_columns and not re.search(
        r"\b(line_text|text|bases)#", shuffled_columns
    )


@pytest.mark.parametrize(
    ("job", "sequence_shuffles"), [(gc_window_histogram, 2), (splice_site_counts, 1)]
)
def test_sequence_jobs_scan_bases_once(
    spark, given_dir, capsys, job, sequence_shuffles
):
    result_df = job(spark, given_dir)
    result_df.collect()
    result_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert final_plan.count("MapInArrow") == 1
    assert (
        len(re.findall(r"hashpartitioning\([^)]*(?:tile_no|vicinity)", final_plan))
        == sequence_shuffles - 1
    )


@pytest.mark.parametrize("name", ["genome.fasta", "genome.fasta.gz"])
def test_overwrite_always_produces_single_regular_file(spark, tmp_path, name):
    for line_count in (10, 260_000, 510_000, 10):
        lines_df = spark.range(line_count).select(
            lit(name).alias("file_path"),
            col("id").alias("line_no"),
            col("id").cast("string").alias("line_text"),
        )
        parts_df = files.write_text_files(lines_df, str(tmp_path))
        assert parts_df.count() == line_count // files.PART_LINES + 1
        assert {*tmp_path.rglob("*")} - {tmp_path / f"{name}.gzi"} == {
            tmp_path / name
        } and (tmp_path / name).is_file()
        assert read_output_lines(tmp_path / name) == [str(i) for i in range(line_count)]


class TaskAwareFilesystem(fs.LocalFileSystem):
    """Local filesystem that fails each task's first attempt just "before" or "after" a file move.

    If no failure point is given, it appends the partition ID to each destination path instead.
    """

    def __init__(self, failure_point: str | None):
        super().__init__()
        self.dies = failure_point

    def __reduce__(self):
        return type(self), (self.dies,)

    def move(self, src, dest):
        failure_point = self.dies if TaskContext.get().attemptNumber() == 0 else None
        if failure_point != "before":
            super().move(
                src, dest if self.dies else f"{dest}.{TaskContext.get().partitionId()}"
            )
        if failure_point:
            raise OSError("made-up loss of an executor")


@pytest.mark.usefixtures("tiny_sizes")
class TestWriters:
    @pytest.mark.parametrize("dies", ["before", "after"])
    def test_task_retry_leaves_complete_output_and_no_temp_files(
        self, spark, tmp_path, monkeypatch, dies
    ):
        monkeypatch.setattr(
            files,
            "task_filesystem",
            lambda _, folder: (TaskAwareFilesystem(dies), folder),
        )
        lines_df = spark.range(3000).select(
            when(col("id") < 5, "a/short").otherwise("a/long").alias("file_path"),
            col("id").alias("line_no"),
            col("id").cast("string").alias("line_text"),
        )
        files.write_text_files(lines_df, str(tmp_path))
        files.gzip_files(lines_df.select("file_path").distinct(), str(tmp_path))

        names = sorted(path.name for path in tmp_path.rglob("*"))
        assert names == ["a", "long", "long.gz", "long.gz.gzi", "short", "short.gz"]
        output_lines = read_output_lines(tmp_path / "a/short.gz") + read_output_lines(
            tmp_path / "a/long.gz"
        )
        assert output_lines == [str(i) for i in range(3000)]

    def test_small_files_from_one_partition_are_written_by_multiple_tasks(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(
            files,
            "task_filesystem",
            lambda _, folder: (TaskAwareFilesystem(None), folder),
        )
        paths_df = spark.range(50, numPartitions=1).select(
            col("id").cast("string").alias("file_path")
        )
        files.write_small_files(
            paths_df.withColumn("file_text", lit("x")), str(tmp_path)
        )
        assert len({path.suffix for path in tmp_path.iterdir()}) >= min(
            spark.sparkContext.defaultParallelism, 4
        )


def test_checkpoint_dir_is_required_on_cluster():
    def make_fake_session(master: str, checkpoint_dir: str | None):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=recorded_dirs.append,
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    recorded_dirs = []
    assert (
        ensure_checkpoint_dir(make_fake_session("yarn", "hdfs:///shared"))
        == recorded_dirs[-1]
        == "hdfs:///shared"
    )
    assert (
        ensure_checkpoint_dir(make_fake_session("local[2]", None)) == recorded_dirs[-1]
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_fake_session("yarn", None))
