"""Test parallel concatenation, compression and reading of one large genome. All genomes and corruption are synthetic."""

import gzip
import random
import struct
import sys
import uuid
import zlib
from functools import reduce

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark import TaskContext, cloudpickle

from contigrade.sources import bgzf, files
from tests.awkward_tables import random_bases

# Executors can't import this module, so pickle the spies defined here by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_rng = random.Random(5)
LINES = [
    ">one",
    *[random_bases(_rng, 60) for _ in range(1500)],
    "",
    ">two é",
    random_bases(_rng, 40_000),
    "ACGT",
]
TEXT = "".join(f"{line}\n" for line in LINES).encode()


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch, tiny_sizes):
    monkeypatch.setattr(bgzf, "BLOCK_TEXT_BYTES", 1000)


def compress_bgzf(text: bytes, level: int = 6) -> tuple[bytes, bytes]:
    """Compress text as BGZF and return the archive and its index."""
    archive = pa.BufferOutputStream()
    index = pa.BufferOutputStream()
    bgzf.write_index(
        bgzf.index_entries(
            [bgzf.write_blocks([text[:777], text[777:]], archive, level)]
        ),
        index,
    )
    return archive.getvalue().to_pybytes(), index.getvalue().to_pybytes()


def record_task_bytes(marker_dir, num_bytes: int) -> None:
    """Create a marker file recording how many bytes the current task processed."""
    (
        marker_dir
        / f"note-{TaskContext.get().taskAttemptId()}-{num_bytes}-{uuid.uuid4().hex}"
    ).touch()


def read_task_totals(marker_dir) -> tuple[int, int]:
    """Return the number of distinct tasks and the total bytes recorded in the marker files."""
    task_ids, byte_counts = zip(
        *[path.name.split("-")[1:3] for path in marker_dir.glob("note-*")]
    )
    return len(set(task_ids)), sum(map(int, byte_counts))


def write_genome(spark, output_dir, file_name: str) -> None:
    table = pa.table(
        {
            "file_path": [file_name] * len(LINES),
            "line_no": range(len(LINES)),
            "line_text": LINES,
        }
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        files.write_text_files(spark.createDataFrame(table), str(output_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("mounted", [True, False])
def test_large_file_is_concatenated_in_parallel_only_on_mounted_filesystems(
    spark, tmp_path, monkeypatch, mounted
):
    original_read_bytes = files.read_bytes

    def spy_read_bytes(filesystem, path: str, start: int, size: int):
        record_task_bytes(tmp_path, size)
        return original_read_bytes(filesystem, path, start, size)

    monkeypatch.setattr(files, "read_bytes", spy_read_bytes)
    if not mounted:
        unmounted_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(
            files, "task_filesystem", lambda _, directory: (unmounted_fs, directory)
        )
    write_genome(spark, tmp_path / "out", "g.fna")

    assert [path.read_bytes() for path in (tmp_path / "out").iterdir()] == [TEXT]
    num_tasks, copied_bytes = read_task_totals(tmp_path)
    assert copied_bytes == len(TEXT) and (num_tasks > 1) == mounted


def test_archive_is_gzip_compatible_and_index_locates_every_block(spark, tmp_path):
    write_genome(spark, tmp_path, "g.fna.gz")
    archive = (tmp_path / "g.fna.gz").read_bytes()
    index = (tmp_path / "g.fna.gz.gzi").read_bytes()
    assert gzip.decompress(archive) == TEXT and archive.endswith(bgzf.END_BLOCK)
    entries = list(struct.iter_unpack("<QQ", index[8:]))
    assert (
        struct.unpack("<Q", index[:8]) == (len(entries),)
        and len(entries) >= len(TEXT) // 1000
    )
    for compressed_offset, uncompressed_offset in entries:
        assert TEXT[uncompressed_offset:].startswith(
            zlib.decompress(archive[compressed_offset:], wbits=31)
        )
