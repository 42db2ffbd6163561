"""Write web pages to dictionary-compressed WARC files and read them back.

The files follow the ``.warc.zst`` convention: a skippable frame holding a Zstandard dictionary, then one frame per
record. Each record can be decompressed independently, while the dictionary captures content shared across records.
"""

import io
import itertools
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    greatest,
    lit,
    md5,
    nullif,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    sha2,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from contigrade.functions.skew import LOOKUP_ROWS, salted_join, salted_lookup
from contigrade.llm.batches import iter_rows, to_batches
from contigrade.scratch import checkpoint_dataframe, new_work_dir
from contigrade.sources.files import staging_folder, task_filesystem

# The magic number of the skippable frame that holds the dictionary.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Dictionary training uses at most this many bytes per sampled record and needs a few dozen samples.
SAMPLE_BYTES = 16 * 1024
MIN_SAMPLES = 64
# Number of chunks to sample from a record longer than SAMPLE_BYTES.
SAMPLE_PIECES = 8

FILE_LIST_SCHEMA = pa.schema(
    {"file_name": pa.string(), "records": pa.int64(), "file_bytes": pa.int64()}
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def _format_record(
    page: Column, original: Column, payload: Column, warc_date: str
) -> Column:
    """Format a WARC 1.1 record: a revisit referring to ``original``, or a response if ``original`` is null."""
    is_revisit = original.isNotNull()
    http_headers = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        octet_length(payload),
    )
    body = when(is_revisit, lit(b"")).otherwise(payload)
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": page["uri"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": concat(lit("sha256:"), page["digest"]),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_headers) + octet_length(body),
    }
    # A null field value produces a null line, which concat_ws skips.
    header_lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    headers = concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), http_headers)
    return concat(headers.cast("binary"), body, lit(b"\r\n\r\n"))


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    dictionary_records: int = 2000,
    dictionary_bytes: int = 112_640,
    file_bytes: int = 256 * 1024 * 1024,
    level: int = 6,
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is stored as a response
    and the others as revisits referring to it. The dictionary is trained on a hash-based sample of at most
    ``dictionary_records`` records, using up to ``SAMPLE_BYTES`` taken from across each record.

    Output rolls over to a new file once it reaches ``file_bytes``. Tasks write to a staging folder, and only files
    from successful attempts are committed and listed in the ``files.parquet`` manifest. Reading all ``*.warc.zst``
    files therefore yields no duplicates from task retries, even after executor loss.

    Null HTML becomes an empty payload. A missing URL becomes ``about:blank``, and whitespace in URLs is
    percent-encoded. Pages without an ID are always responses. Duplicate rows are all written, as identical records.
    Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    uri = coalesce(nullif("url", lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    record_hash = md5(concat_ws(" ", "page_id", "uri", "digest", lit(warc_date)))
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    captures = (
        pages.select(
            "page_id",
            uri.alias("uri"),
            coalesce("html", lit("")).cast("binary").alias("payload"),
        )
        .withColumn("digest", sha2("payload", 256))
        .withColumn(
            "page", F.struct("page_id", "uri", "digest", record_id.alias("record_id"))
        )
    )
    originals = (
        captures.where(
            col("page_id").isNotNull() & (octet_length("payload") >= min_revisit_bytes)
        )
        .groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("captures"))
        .where(col("captures") > 1)
        .drop("captures")
    )
    records = (
        salted_lookup(captures, originals, ["digest"], salt_by="page_id", how="left")
        .withColumn(
            "original", when(col("page_id") != col("original.page_id"), col("original"))
        )
        .withColumn(
            "record",
            _format_record(col("page"), col("original"), col("payload"), warc_date),
        )
    )

    row_hash = xxhash64("page_id", "uri")
    # Split each record into equal segments and sample one chunk from each at a hash-based offset.
    # Short records are used in full.
    chunk_bytes = SAMPLE_BYTES // SAMPLE_PIECES
    stride = greatest(ceil(octet_length("record") / SAMPLE_PIECES), lit(chunk_bytes))
    offsets = [
        i * stride + pmod(xxhash64(row_hash, lit(i)), stride - chunk_bytes + 1)
        for i in range(SAMPLE_PIECES)
    ]
    chunks = [
        substring("record", (offset + 1).cast("int"), chunk_bytes) for offset in offsets
    ]
    sampled_records = (
        records.where(pmod(row_hash, lit(pages.count() // dictionary_records + 1)) == 0)
        .select(row_hash.alias("draw"), concat(*chunks).alias("record"))
        .orderBy("draw")
        .limit(dictionary_records)
    )
    samples = [bytes(row.record) for row in sampled_records.collect()] or [
        REVISIT_PROFILE.encode()
    ]
    samples *= MIN_SAMPLES // len(samples) + 1
    dictionary = zstandard.train_dictionary(
        dictionary_bytes, samples, k=1024, d=8, level=level
    ).as_bytes()

    filesystem, root = task_filesystem(spark, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        frames = (compressor.compress(record) for (record,) in iter_rows(batches))
        for first_frame in frames:
            file_name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
            with filesystem.open_output_stream(
                f"{staging_dir}/{file_name}", compression=None
            ) as stream:
                file_size = stream.write(
                    struct.pack("<II", DICTIONARY_FRAME_MAGIC, len(dictionary))
                    + dictionary
                )
                record_count = 0
                for frame in itertools.chain([first_frame], frames):
                    record_count, file_size = (
                        record_count + 1,
                        file_size + stream.write(frame),
                    )
                    if file_size >= file_bytes:
                        break
            yield file_name, record_count, file_size

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name in batch["file_name"].to_pylist():
                try:
                    filesystem.move(f"{staging_dir}/{file_name}", f"{root}/{file_name}")
                except FileNotFoundError:
                    # An earlier attempt of this task may have already moved the file.
                    if not filesystem.get_file_info(f"{root}/{file_name}").is_file:
                        raise
            yield batch

    with staging_folder(filesystem, root) as staging_dir:
        staged_files = checkpoint_dataframe(
            records.select("record").mapInArrow(
                lambda batches: to_batches(write_files(batches), FILE_LIST_SCHEMA),
                from_arrow_schema(FILE_LIST_SCHEMA),
            )
        )
        staged_files.mapInArrow(commit_files, staged_files.schema).write.parquet(
            f"{folder}/files.parquet"
        )


def _parse_records(stream: BinaryIO) -> Iterator[tuple]:
    """Stream one ``.warc.zst`` file as ``RECORD_SCHEMA`` rows, holding one record in memory at a time."""
    magic, dictionary_size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME_MAGIC:
        raise ValueError("The archive doesn't start with a dictionary frame.")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(stream.read(dictionary_size))
    )
    reader = io.BufferedReader(
        decompressor.stream_reader(stream, read_across_frames=True)
    )

    while reader.readline():
        header_lines = iter(lambda: reader.readline().rstrip(b"\r\n"), b"")
        fields = dict(
            line.decode(errors="replace").split(": ", 1) for line in header_lines
        )
        content_block = reader.read(int(fields["Content-Length"]))
        if reader.read(4) != b"\r\n\r\n":
            raise ValueError(f"Record {fields['WARC-Record-ID']} is cut off.")
        yield (
            int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None,
            fields["WARC-Target-URI"],
            fields["WARC-Type"],
            fields["WARC-Record-ID"],
            fields.get("WARC-Refers-To"),
            (
                content_block.partition(b"\r\n\r\n")[2]
                if fields["WARC-Type"] == "response"
                else None
            ),
        )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records written to ``folder`` by :func:`write_warc` into a DataFrame with ``RECORD_SCHEMA``.

    A revisit has a null payload and references its response in ``refers_to_record``. A corrupt file fails the job.
    """
    filesystem, root = task_filesystem(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for file_name, remaining_records, _ in iter_rows(batches):
            with filesystem.open_input_stream(
                f"{root}/{file_name}", compression=None
            ) as stream:
                for record in _parse_records(stream):
                    remaining_records -= 1
                    yield record
            if remaining_records:
                raise ValueError(
                    f"{file_name} lacks {remaining_records} of its records."
                )

    return (
        spark.read.schema(from_arrow_schema(FILE_LIST_SCHEMA))
        .parquet(f"{folder}/files.parquet")
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file_name")
        .mapInArrow(
            lambda batches: to_batches(read_files(batches), RECORD_SCHEMA),
            from_arrow_schema(RECORD_SCHEMA),
        )
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the ``pages`` table, read it back, and return each page's record type, payload size and digest.

    A revisit takes its size and digest from the response it refers to, which verifies that the reference resolves.
    """
    folder = output_dir or new_work_dir(spark, "warc")
    write_warc(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)

    records = checkpoint_dataframe(
        read_warc(spark, folder)
        .withColumn("payload_bytes", octet_length("payload").cast("long"))
        .withColumn("payload_digest", sha2("payload", 256))
        .drop("url", "payload")
    )
    responses = records.where(col("record_type") == "response")
    revisits = records.where(col("record_type") == "revisit").select(
        "page_id", "record_type", "refers_to_record"
    )
    response_lookup = responses.select(
        col("record_id").alias("refers_to_record"),
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    ).distinct()
    resolved_revisits = salted_join(
        revisits,
        response_lookup,
        ["refers_to_record"],
        "page_id",
        LOOKUP_ROWS,
        how="left",
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
