"""Test job resource usage: scratch disk, worker memory, shuffles and Spark driver traffic."""

import errno
import itertools
import os
import random
import time
from pathlib import Path
from types import SimpleNamespace

import pyarrow.compute as pc
import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from contigrade.metering import metered
from contigrade.operators.comparison import sequence_redundancy_estimate
from contigrade.operators.proteins import protein_families
from contigrade.sources import files
from tests.awkward_tables import number_lines, random_bases, write_tables
from tests.helpers import write_files


def test_write_text_files_cleans_up_shuffle_files(spark, tmp_path):
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in block_manager.localDirsString()
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    initial_files = list_shuffle_files()
    lines_df = spark.range(1000).selectExpr(
        "concat(id % 7, '.txt') file_path", "id line_no", "string(id) line_text"
    )
    files.write_text_files(lines_df, str(tmp_path))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert (tmp_path / "3.txt").read_text().split() == [
        str(line_no) for line_no in range(3, 1000, 7)
    ]


def test_protein_families_does_not_broadcast_data_that_scales_with_hits(
    spark, tmp_path, monkeypatch
):
    hits = [
        ("A", f"t{n}", "db", f"s{n + offset}", 1, 90.0, 50, 1e-9, 99.0)
        for n in range(4)
        for offset in (0, 1)
    ]
    broadcast_calls = []
    monkeypatch.setattr(F, "broadcast", lambda df: broadcast_calls.append(df) or df)
    families = protein_families(
        spark, write_tables(tmp_path, protein_hits=hits)
    ).collect()
    assert sorted(map(tuple, families)) == [
        ("A", f"t{n}", "s0", 4, 1) for n in range(4)
    ]
    assert not broadcast_calls


def test_listing_loads_one_directory_at_a_time(spark, tmp_path, monkeypatch):
    paths = {
        f"{top_dir}/{subdir}/{name}"
        for top_dir in "abc"
        for subdir in "xyz"
        for name in "12"
    }
    root = write_files(tmp_path, dict.fromkeys(paths, ""))
    listings = []

    def get_file_info(selector: fs.FileSelector) -> list[fs.FileInfo]:
        listings.append(fs.LocalFileSystem().get_file_info(selector))
        return listings[-1]

    entries = files._iter_folder_entries(
        SimpleNamespace(get_file_info=get_file_info), root, to_the_bottom=True
    )
    assert next(entries).is_file and list(map(len, listings)) == [3, 3, 2]

    monkeypatch.setattr(files, "BATCH_FILES", 4)
    assert sorted(
        row.file_path for row in files.list_files(spark, root, [""], 0).collect()
    ) == sorted(paths)


def test_part_metadata_is_streamed_in_batches():
    counter = itertools.count()
    stub_df = SimpleNamespace(mapInArrow=lambda func, schema: func(iter(())))
    batches = files._map_partitions(
        stub_df, lambda _: ((part_no,) for part_no in counter), "part long"
    )
    assert next(batches)["part"].to_pylist() == list(range(files.BATCH_FILES))
    assert next(counter) == files.BATCH_FILES


def test_temp_files_use_bounded_per_task_directories(tmp_path, monkeypatch):
    monkeypatch.setattr(files, "BATCH_FILES", 3)
    path_generators = [
        files._generate_temp_paths(fs.LocalFileSystem(), str(tmp_path))
        for _ in range(2)
    ]
    temp_paths = {
        Path(path)
        for generator in path_generators
        for path in itertools.islice(generator, 6)
    }
    assert len(temp_paths) == 12 and {path.parent for path in temp_paths} == set(
        tmp_path.iterdir()
    )
    assert len(list(tmp_path.iterdir())) == 4


def test_sketches_of_small_genomes_are_not_shuffled(spark, tmp_path):
    genomes = {f"A{n}": random_bases(random.Random(n), 4000) for n in range(30)}
    lines = [
        line
        for acc, bases in genomes.items()
        for line in number_lines(acc, [">s", bases])
    ]
    with metered(spark) as usage:
        estimates = sequence_redundancy_estimate(
            spark, write_tables(tmp_path, fasta_lines=lines)
        ).collect()
    assert [row.total_words for row in estimates] == [3980] * 30
    assert all(row.distinct_words > 0.95 * 3980 for row in estimates)
    assert usage.shuffled_bytes < 3 * 30 * 4000


@pytest.mark.parametrize("has_links", [True, False])
def test_new_files_are_committed_with_hard_links_when_supported(
    tmp_path, monkeypatch, has_links
):
    original_link = os.link
    linked_paths = []
    target = tmp_path / "a/b/é.tsv"

    def spy_link(src: bytes, dst: bytes) -> None:
        if not has_links:
            raise OSError(errno.EPERM, "made-up disk without hard links")
        original_link(src, dst)
        linked_paths.append(Path(dst.decode()))

    monkeypatch.setattr(os, "link", spy_link)
    for text in ("new", "replaced"):
        (tmp_path / "draft").write_text(text)
        for _attempt in range(2):
            files._commit_file(
                fs.LocalFileSystem(), f"{tmp_path}/draft", str(target), len(text)
            )
        assert target.read_text() == text and target.stat().st_nlink == 1
        assert not (tmp_path / "draft").exists()
    assert linked_paths == [target] * has_links
