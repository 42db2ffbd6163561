"""Distributed listing, reading and writing of text files with job-defined names.

Genome tools expect single files like ``Species_GCA_1.1_asb.fasta``, which Spark's writers can't produce. Here, tasks
sort and compress the parts of a file in parallel into a staging folder. The parts are then concatenated, which is
also valid for gzip, and the result atomically replaces the target. A path therefore always holds a complete
regular file, old or new, regardless of file size or task failures.
"""

import codecs
import itertools
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    regexp_extract,
    sequence,
    when,
)

from contigrade.functions.skew import running_aggregate
from contigrade.functions.text import percent_decode
from contigrade.metering import track_cpu_time
from contigrade.scratch import checkpoint_dataframe, freed_shuffles
from contigrade.sources.bgzf import (
    GzipMemberReader,
    index_entries,
    write_blocks,
    write_index,
)

# Line numbers per file part, about 20 MB of FASTA. Each part is sorted and written by one task.
PART_LINES = 250_000
# Size of the byte range that one task reads or writes, and how much of it is buffered at a time.
RANGE_BYTES = 32 * 1024 * 1024
BUFFER_BYTES = 4 * 1024 * 1024
GZIP_LEVEL = 6
# Maximum number of file or part metadata rows that a task buffers per output batch.
BATCH_FILES = 4096
# A part is ``size`` bytes at ``draft_offset`` in the temp file ``draft``. ``blocks`` holds its gzip block sizes.
STAGED_PARTS_SCHEMA = "file_path string, part long, draft string, draft_offset long, size long, lines long, blocks binary"
PART_OFFSETS_SCHEMA = "file_path string, start long, size long, lines_before long, draft string, draft_offset long, whole string"


def resolve_filesystem_uri(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Return the PyArrow-compatible URI of a folder's filesystem, and the folder's path within it.

    As in Spark, a folder without a scheme resolves to the cluster's default filesystem, not to a local disk.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    uri = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    )
    scheme = {"s3a": "s3"}.get(uri.getScheme(), uri.getScheme())
    return f"{scheme}://{uri.getRawAuthority() or ''}/", uri.getPath()


def open_filesystem(uri: str, path: str) -> tuple[fs.FileSystem, str]:
    filesystem, base = fs.FileSystem.from_uri(uri)
    return filesystem, base.rstrip("/") + path


def task_filesystem(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    """Return a PyArrow filesystem that can be serialized to tasks, and the folder's path within it."""
    return open_filesystem(*resolve_filesystem_uri(spark, folder))


@contextmanager
def staging_folder(filesystem: fs.FileSystem, root: str) -> Iterator[str]:
    """Create a hidden staging folder under ``root`` and delete it on exit, including files left by failed tasks."""
    staging_dir = f"{root}/.staging-{uuid.uuid4().hex}"
    filesystem.create_dir(staging_dir)
    try:
        yield staging_dir
    finally:
        filesystem.delete_dir(staging_dir)


def _generate_temp_paths(filesystem: fs.FileSystem, staging_dir: str) -> Iterator[str]:
    """Yield unique temp file paths in small per-task folders, to avoid lock contention on a shared folder."""
    while True:
        folder = f"{staging_dir}/{uuid.uuid4().hex}"
        filesystem.create_dir(folder)
        yield from (f"{folder}/{index}" for index in range(BATCH_FILES))


def read_bytes(
    filesystem: fs.FileSystem, path: str, start: int, size: int
) -> Iterator[bytes]:
    """Yield a byte range of a file in bounded chunks. Raises ``OSError`` if the range extends past the end."""
    with filesystem.open_input_file(path) as file:
        if file.size() < start + size:
            raise OSError(f"{path} has become shorter since it was listed.")
        for offset in range(start, start + size, BUFFER_BYTES):
            yield file.read_at(min(BUFFER_BYTES, start + size - offset), offset)


def split_into_byte_ranges(files: DataFrame) -> DataFrame:
    """Explode each file of ``size_bytes`` into one row per task-sized byte range (``start``, ``size``)."""
    last_byte = greatest(col("size_bytes") - 1, lit(0))
    return files.withColumn(
        "start", explode(sequence(lit(0), last_byte, lit(RANGE_BYTES)))
    ).withColumn("size", least(col("size_bytes") - col("start"), lit(RANGE_BYTES)))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and stream the rows it yields."""
    column_names = [field.split()[0] for field in schema.split(", ")]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row_batch in itertools.batched(func(batches), BATCH_FILES):
            yield pa.record_batch(list(zip(*row_batch)), column_names)

    return rows.mapInArrow(track_cpu_time(process_partition), schema)


def _foreach_partition(rows: DataFrame, func: Callable[[Iterator[dict]], None]) -> None:
    """Apply ``func`` to each partition's rows for its filesystem side effects."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(iter_rows(batches))
        yield from ()

    rows.mapInArrow(track_cpu_time(process_partition), "unused int").write.format(
        "noop"
    ).mode("append").save()


def _try_commit_by_hard_link(temp_path: bytes, target: bytes) -> bool:
    """Try to move a local temp file by hard link. Returns False if ``target`` exists or links are unsupported.

    Linux serializes cross-directory renames within a filesystem, which blocks concurrent tasks. A hard link locks
    only the destination directory and is also atomic.
    """
    try:
        try:
            os.link(temp_path, target)
        except FileNotFoundError:
            os.makedirs(os.path.dirname(target), exist_ok=True)
            os.link(temp_path, target)
        os.unlink(temp_path)
    except OSError:
        return False
    return True


def _commit_file(
    filesystem: fs.FileSystem, temp_path: str, target: str, size: int
) -> None:
    # Check the exact type, since a wrapper or subclass of the local filesystem may override how files are moved.
    if type(filesystem) is fs.LocalFileSystem and _try_commit_by_hard_link(
        temp_path.encode(), target.encode()
    ):
        return
    filesystem.create_dir(target.rsplit("/", 1)[0])
    try:
        filesystem.move(temp_path, target)
    except FileNotFoundError:
        # An earlier attempt of this task may have already committed the file.
        if filesystem.get_file_info(target).size != size:
            raise


def _write_parts_in_parallel(
    parts: DataFrame, filesystem: fs.LocalFileSystem, root: str
) -> None:
    """Write parts in parallel to their ``start`` offsets in the merged temp file (``whole``), then commit it.

    Each stripe of a file is written by one task, so no two machines write to the same page. Retries are idempotent:
    they write the same bytes to the same offsets.
    """
    num_partitions = parts.sparkSession.sparkContext.defaultParallelism
    start = col("start")
    end = col("start") + col("size")
    stripe = col("stripe")
    lower = greatest(start, stripe * RANGE_BYTES)
    upper = least(end, (stripe + 1) * RANGE_BYTES)
    segments = (
        parts.where(col("size") > 0)
        .withColumn(
            "stripe",
            explode(
                sequence(floor(start / RANGE_BYTES), floor((end - 1) / RANGE_BYTES))
            ),
        )
        .withColumns(
            {
                "start": lower,
                "size": upper - lower,
                "draft_offset": col("draft_offset") + lower - start,
            }
        )
    )

    def write_segments(rows: Iterator[dict]) -> None:
        for merged_path, file_segments in itertools.groupby(
            rows, key=itemgetter("whole")
        ):
            with open(merged_path, "r+b") as file:
                for segment in file_segments:
                    file.seek(segment["start"])
                    file.writelines(
                        read_bytes(
                            filesystem,
                            segment["draft"],
                            segment["draft_offset"],
                            segment["size"],
                        )
                    )

    def commit_files(rows: Iterator[dict]) -> None:
        for file in rows:
            _commit_file(
                filesystem, file["whole"], f"{root}/{file['file_path']}", file["size"]
            )

    _foreach_partition(
        segments.repartition(num_partitions, "whole", stripe).sortWithinPartitions(
            "whole", "start"
        ),
        write_segments,
    )
    _foreach_partition(
        parts.groupBy("file_path", "whole").agg(F.sum("size").alias("size")),
        commit_files,
    )


def _concatenate_parts(
    parts: DataFrame, filesystem: fs.FileSystem, root: str, staging_dir: str
) -> DataFrame:
    """Concatenate each file's staged parts in order and commit the file. Returns each part's final offsets.

    One task per file computes the offsets from the part sizes. Files larger than ``RANGE_BYTES`` are then written
    in parallel. This requires a mounted filesystem; on other filesystems, that one task copies all the parts.
    """
    supports_random_writes = isinstance(filesystem, fs.LocalFileSystem)

    def write_block_index(file_parts: list[dict], index_path: str) -> None:
        entries = index_entries(part["blocks"] for part in file_parts)
        temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
        # A single block needs no index, unless a stale one must be overwritten.
        if len(entries) or filesystem.get_file_info(index_path).is_file:
            with filesystem.open_output_stream(temp_path) as stream:
                write_index(entries, stream)
                size = stream.tell()
            _commit_file(filesystem, temp_path, index_path, size)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file_path, group in itertools.groupby(
            iter_rows(batches), key=itemgetter("file_path")
        ):
            file_parts, target = list(group), f"{root}/{file_path}"
            *starts, size = itertools.accumulate(
                (part["size"] for part in file_parts), initial=0
            )
            line_offsets = itertools.accumulate(
                (part["lines"] for part in file_parts), initial=0
            )
            if file_path.endswith(".gz"):
                write_block_index(file_parts, f"{target}.gzi")

            merged_path = f"{staging_dir}/{uuid.uuid4().hex}"
            pending_path = ""
            if len({part["draft"] for part in file_parts}) == 1:
                _commit_file(filesystem, file_parts[0]["draft"], target, size)
            elif supports_random_writes and size > RANGE_BYTES:
                filesystem.open_output_stream(merged_path).close()
                os.truncate(merged_path, size)
                pending_path = merged_path
            else:
                with filesystem.open_output_stream(merged_path) as stream:
                    for part in file_parts:
                        stream.writelines(
                            read_bytes(
                                filesystem,
                                part["draft"],
                                part["draft_offset"],
                                part["size"],
                            )
                        )
                _commit_file(filesystem, merged_path, target, size)
            for part, start, line_offset in zip(file_parts, starts, line_offsets):
                yield file_path, start, part["size"], line_offset, part["draft"], part[
                    "draft_offset"
                ], pending_path

    observation = Observation()
    is_pending = col("whole") != ""
    by_file = parts.repartition(
        parts.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    part_offsets = _map_partitions(
        by_file.sortWithinPartitions("file_path", "part"),
        merge_parts,
        PART_OFFSETS_SCHEMA,
    )
    part_offsets = checkpoint_dataframe(
        part_offsets.observe(observation, count_if(is_pending).alias("unfilled"))
    )
    if observation.get["unfilled"]:
        _write_parts_in_parallel(part_offsets.where(is_pending), filesystem, root)
    return part_offsets.select("file_path", "start", "size", "lines_before")


def write_text_files(lines: DataFrame, folder: str) -> DataFrame:
    """Write rows of ``file_path``, ``line_no`` and ``line_text`` as files under ``folder``, overwriting existing ones.

    Paths ending in ``.gz`` use blocked gzip, with a ``.gzi`` index if there are multiple blocks. A null
    ``line_text`` writes no line and can be used to create an empty file. ``lines`` is computed and shuffled once,
    and the shuffle data is cleaned up afterwards.

    Returns one row per part of each ``file_path``, with its ``start`` and ``size`` in bytes and its line offset
    (``lines_before``). Each part can be read independently, even in a gzip file.
    """
    filesystem, root = task_filesystem(lines.sparkSession, folder)

    def iter_part_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, int, int, pa.Buffer]]:
        """Concatenate each batch's lines once, even if it spans multiple files, and yield one slice per part."""
        for batch in batches:
            paths, parts = batch["file_path"], batch["part"].to_numpy()
            is_same_part = pc.equal(paths[1:], paths[:-1]).to_numpy(
                zero_copy_only=False
            ) & (np.diff(parts) == 0)
            part_starts, texts = (
                np.append(0, np.flatnonzero(~is_same_part) + 1),
                batch["line_text"],
            )
            line_counts = np.add.reduceat(
                texts.is_valid().to_numpy(zero_copy_only=False),
                part_starts,
                dtype="int64",
            )
            sizes = np.add.reduceat(
                pc.binary_length(texts).fill_null(0).to_numpy(),
                part_starts,
                dtype="int64",
            )
            texts = texts.drop_null()
            buffer = pc.binary_join(
                pa.ListArray.from_arrays([0, len(texts)], texts), ""
            )[0].as_buffer()
            metadata = (
                column.tolist()
                for column in (
                    parts[part_starts],
                    line_counts,
                    sizes.cumsum() - sizes,
                    sizes,
                )
            )
            for file_path, part, line_count, start, size in zip(
                paths.take(part_starts).to_pylist(), *metadata
            ):
                yield file_path, part, line_count, buffer.slice(start, size)

    def iter_buffers(
        part_chunks: Iterable[tuple[str, int, int, pa.Buffer]], line_counts: list[int]
    ) -> Iterator[pa.Buffer]:
        for _, _, line_count, buffer in part_chunks:
            line_counts.append(line_count)
            yield buffer

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        by_file = itertools.groupby(iter_part_chunks(batches), key=itemgetter(0))
        for (file_path, file_chunks), temp_path in zip(
            by_file, _generate_temp_paths(filesystem, staging_dir)
        ):
            with filesystem.open_output_stream(temp_path) as stream:
                for part, part_chunks in itertools.groupby(
                    file_chunks, key=itemgetter(1)
                ):
                    offset, line_counts, blocks = stream.tell(), [], b""
                    if file_path.endswith(".gz"):
                        blocks = write_blocks(
                            iter_buffers(part_chunks, line_counts), stream, GZIP_LEVEL
                        )
                    else:
                        stream.writelines(iter_buffers(part_chunks, line_counts))
                    yield file_path, part, temp_path, offset, stream.tell() - offset, sum(
                        line_counts
                    ), blocks

    with staging_folder(filesystem, root) as staging_dir, freed_shuffles(
        lines.sparkSession
    ):
        sorted_lines = (
            lines.withColumn("part", floor(greatest("line_no", lit(0)) / PART_LINES))
            .repartition("file_path", "part")
            .sortWithinPartitions("file_path", "part", "line_no")
            .select(
                "file_path", "part", concat("line_text", lit("\n")).alias("line_text")
            )
        )
        return _concatenate_parts(
            _map_partitions(sorted_lines, write_parts, STAGED_PARTS_SCHEMA),
            filesystem,
            root,
            staging_dir,
        )


def gzip_files(files: DataFrame, folder: str) -> None:
    """Write a ``.gz`` copy next to each ``file_path`` under ``folder``. An empty file produces an empty copy.

    Tasks compress byte ranges of the files directly, so no content is shuffled. The copies are blocked and indexed
    as in :func:`write_text_files`.
    """
    spark = files.sparkSession
    filesystem, root = task_filesystem(spark, folder)

    def compress_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        ranges = map(itemgetter("file_path", "start", "size"), iter_rows(batches))
        for (file_path, start, size), temp_path in zip(
            ranges, _generate_temp_paths(filesystem, staging_dir)
        ):
            with filesystem.open_output_stream(temp_path) as stream:
                blocks = write_blocks(
                    read_bytes(filesystem, f"{root}/{file_path}", start, size),
                    stream,
                    GZIP_LEVEL,
                )
                yield f"{file_path}.gz", start, temp_path, 0, stream.tell(), 0, blocks

    with staging_folder(filesystem, root) as staging_dir:
        ranges = split_into_byte_ranges(stat_files(files, folder))
        ranges = ranges.repartition(
            spark.sparkContext.defaultParallelism, "file_path", "start"
        )
        _concatenate_parts(
            _map_partitions(ranges, compress_ranges, STAGED_PARTS_SCHEMA),
            filesystem,
            root,
            staging_dir,
        )


def write_small_files(files: DataFrame, folder: str, repartition: bool = True) -> None:
    """Write one file per row of ``file_path`` and ``file_text``, in parallel across all cores.

    A null ``file_text`` produces an empty file. As in :func:`write_text_files`, each file is committed atomically.
    Disable ``repartition`` to avoid a shuffle if the rows are already well partitioned.
    """
    spark = files.sparkSession
    filesystem, root = task_filesystem(spark, folder)

    def write_files(rows: Iterator[dict]) -> None:
        for file, temp_path in zip(rows, _generate_temp_paths(filesystem, staging_dir)):
            with filesystem.open_output_stream(temp_path) as stream:
                size = stream.write((file["file_text"] or "").encode())
            _commit_file(filesystem, temp_path, f"{root}/{file['file_path']}", size)

    files = files.select("file_path", "file_text")
    if repartition:
        files = files.repartition(spark.sparkContext.defaultParallelism, "file_path")
    with staging_folder(filesystem, root) as staging_dir:
        _foreach_partition(files, write_files)


def read_small_files(
    files: DataFrame,
    folder: str,
    condition: Column | None = None,
    repartition: bool = True,
) -> DataFrame:
    """Add the content of each ``file_path`` under ``folder`` as ``file_text``, or null if the file is missing.

    Unlike Spark's readers, this distinguishes empty placeholders from missing files and needs no driver-side listing.
    Files that don't match ``condition`` aren't read. See :func:`write_small_files` for ``repartition``.
    """
    spark = files.sparkSession
    filesystem, root = task_filesystem(spark, folder)

    @pandas_udf("string")
    def read_file_texts(file_paths: pd.Series) -> pd.Series:
        def read_file(file_path: str) -> str | None:
            try:
                with filesystem.open_input_stream(f"{root}/{file_path}") as stream:
                    return stream.read().decode(errors="replace")
            except FileNotFoundError:
                return None

        return file_paths.map(read_file, na_action="ignore")

    if repartition:
        files = files.repartition(spark.sparkContext.defaultParallelism, "file_path")
    path_to_read = (
        col("file_path") if condition is None else when(condition, col("file_path"))
    )
    return files.withColumn(
        "file_text", read_file_texts.asNondeterministic()(path_to_read)
    )


def stat_files(
    files: DataFrame, folder: str, partition_by: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Add ``size_bytes`` and ``modified_ns`` for each ``file_path`` under ``folder``, or null if the file is missing.

    Rows are repartitioned across all cores by the ``partition_by`` columns, and the result keeps that partitioning.
    """
    spark = files.sparkSession
    filesystem, root = task_filesystem(spark, folder)
    stat_type = pa.struct({"size_bytes": pa.int64(), "modified_ns": pa.int64()})

    @arrow_udf("size_bytes long, modified_ns long")
    def stat_paths(file_paths: pa.Array) -> pa.Array:
        file_infos = filesystem.get_file_info(
            [f"{root}/{file_path}" for file_path in file_paths.to_pylist()]
        )
        return pa.array(
            [
                (info.size, info.mtime_ns) if info.is_file else None
                for info in file_infos
            ],
            stat_type,
        )

    repartitioned = files.repartition(
        spark.sparkContext.defaultParallelism, *partition_by
    )
    return repartitioned.withColumn(
        "_state", stat_paths.asNondeterministic()("file_path")
    ).select(*files.columns, "_state.*")


def _iter_folder_entries(
    filesystem: fs.FileSystem, folder: str, to_the_bottom: bool
) -> Iterator[fs.FileInfo]:
    """Yield a folder's direct entries, or all its files recursively if ``to_the_bottom`` is set.

    Folders are listed one at a time to avoid holding an entire subtree in memory.
    """
    pending_folders = [folder]
    while pending_folders:
        for entry in filesystem.get_file_info(
            fs.FileSelector(pending_folders.pop(), allow_not_found=True)
        ):
            if to_the_bottom and entry.type == fs.FileType.Directory:
                pending_folders.append(entry.path)
            else:
                yield entry


def list_files(
    spark: SparkSession, folder: str, subfolders: list[str], fanout_levels: int = 2
) -> DataFrame:
    """Recursively list the files in the given subfolders of ``folder``, using the ``artifacts`` table schema.

    An empty name refers to ``folder`` itself. Unlike Spark's own listing, this includes empty and hidden files.
    The first ``fanout_levels`` levels are listed one at a time and repartitioned, so each task traverses only
    small subtrees. ``incomplete`` is always false, since files are committed atomically.
    """
    filesystem, root = task_filesystem(spark, folder)
    schema = "file_path string, is_folder boolean, size_bytes long, modified_at timestamp_ntz"

    def expand_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[~batch["is_folder"]].drop(columns="to_the_bottom")
            entries = (
                entry
                for row in batch[batch["is_folder"]].itertuples()
                for entry in _iter_folder_entries(
                    filesystem, f"{root}/{row.file_path}".rstrip("/"), row.to_the_bottom
                )
            )
            for entry_batch in itertools.batched(entries, BATCH_FILES):
                yield pd.DataFrame(
                    {
                        "file_path": [
                            entry.path[len(root) + 1 :] for entry in entry_batch
                        ],
                        "is_folder": [
                            entry.type == fs.FileType.Directory for entry in entry_batch
                        ],
                        "size_bytes": [entry.size or 0 for entry in entry_batch],
                        "modified_at": np.array(
                            [(entry.mtime_ns or 0) // 1000 for entry in entry_batch],
                            "datetime64[us]",
                        ),
                    }
                )

    existing_folders = [
        name
        for name in subfolders
        if filesystem.get_file_info(f"{root}/{name}").type == fs.FileType.Directory
    ]
    entries = spark.range(1, numPartitions=1).select(
        explode(lit(existing_folders).cast("array<string>")).alias("file_path"),
        lit(True).alias("is_folder"),
        lit(0).cast("long").alias("size_bytes"),
        lit(None).cast("timestamp_ntz").alias("modified_at"),
    )
    for level in range(fanout_levels + 1 if existing_folders else 0):
        if level > 0:
            entries = entries.repartition(
                spark.sparkContext.defaultParallelism, "file_path"
            )
        entries = entries.withColumn(
            "to_the_bottom", lit(level == fanout_levels)
        ).mapInPandas(expand_folders, schema)
    return (
        entries.where(~col("is_folder"))
        .drop("is_folder")
        .withColumn("incomplete", lit(False))
    )


def _add_line_numbers(texts: DataFrame, **keys: Column) -> DataFrame:
    """Add a 1-based ``line_no`` to the output of Spark's text reader, restarting for each group of ``keys``."""
    lines = texts.select(
        *[key.alias(name) for name, key in keys.items()],
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("scan_order"),
        col("value").alias("line_text"),
    )
    numbered = running_aggregate(
        checkpoint_dataframe(lines),
        list(keys),
        col("split"),
        ["scan_order"],
        {"line_no": lit(1)},
    )
    return numbered.select(*keys, "line_no", "line_text")


def read_text_file(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Read one file with Spark's text reader, as ``line_no`` (1-based) and ``line_text``."""
    return _add_line_numbers(spark.read.text(path, lineSep=line_separator))


def read_text_files(spark: SparkSession, path: str, name_pattern: str) -> DataFrame:
    """Read the files in a folder that match a glob pattern, as ``file_name``, ``line_no`` and ``line_text``."""
    file_name = percent_decode(regexp_extract("_metadata.file_path", r"([^/]+)\z", 1))
    return _add_line_numbers(
        spark.read.text(path, pathGlobFilter=name_pattern), file_name=file_name
    )


def align_chunks_to_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Realign consecutive chunks to line boundaries, dropping the trailing LF of each output chunk."""
    pending, pending_bytes = [], 0
    for chunk in chunks:
        pending.append(chunk)
        pending_bytes += len(chunk)
        if pending_bytes >= BUFFER_BYTES and b"\n" in chunk:
            complete_lines, _, remainder = b"".join(pending).rpartition(b"\n")
            pending = [remainder]
            pending_bytes = len(remainder)
            yield complete_lines
    if pending_bytes:
        yield b"".join(pending).removesuffix(b"\n")


def split_lines(chunks: Iterable[bytes], starts_file: bool) -> Iterator[pa.StringArray]:
    """Split consecutive UTF-8 chunks into lines on LF, dropping the byte order mark at the start of a file."""
    for index, text in enumerate(align_chunks_to_lines(chunks)):
        text = (
            text.removeprefix(codecs.BOM_UTF8) if starts_file and index == 0 else text
        )
        yield pc.split_pattern(pa.array([text.decode(errors="replace")]), "\n").values


def iter_line_batches(
    chunks: Iterable[bytes], key: str, value: str, line_offset: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of ``line_no`` and ``line_text`` from consecutive chunks, with column ``key`` set to ``value``."""
    for lines in split_lines(chunks, starts_file=line_offset == 0):
        line_numbers = line_offset + 1 + np.arange(len(lines))
        yield pa.record_batch(
            {
                key: pa.repeat(value, len(lines)),
                "line_no": line_numbers,
                "line_text": lines,
            }
        )
        line_offset += len(lines)


def read_lines(parts: DataFrame, folder: str) -> DataFrame:
    """Read the gzipped parts returned by :func:`write_text_files`, as ``file_path``, ``line_no`` and ``line_text``.

    Corrupt data or a read error fails the task.
    """
    spark = parts.sparkSession
    filesystem, root = task_filesystem(spark, folder)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in iter_rows(batches):
            with filesystem.open_input_file(f"{root}/{part['file_path']}") as file:
                chunks = GzipMemberReader(
                    file,
                    part["start"],
                    part["start"] + part["size"],
                    min(BUFFER_BYTES, 4 * part["size"]),
                )
                yield from iter_line_batches(
                    chunks, "file_path", part["file_path"], part["lines_before"]
                )

    repartitioned = parts.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "file_path", "start"
    )
    return repartitioned.mapInArrow(
        track_cpu_time(read_parts), "file_path string, line_no long, line_text string"
    )
