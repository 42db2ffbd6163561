"""Test WARC archives with the library reader and by decoding frames directly. All pages are synthetic."""

import hashlib
import struct
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark import TaskContext

from contigrade.llm import warc
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    sort_rows,
    prose,
    make_dataframe,
)


def reference_summary(rows: list[tuple]) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    summary = []
    for page_id, payload in payloads:
        first_id = min(
            (
                other_id
                for other_id, other_payload in payloads
                if other_payload == payload and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 100 and page_id not in (first_id, None)
        type_fields = ("revisit", first_id) if is_revisit else ("response", None)
        summary.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_fields)
        )
    return sort_rows(summary)


def test_given_pages_round_trip(spark, given_dir):
    rows = [
        (row["page_id"], row["url"], row["html"])
        for row in read_table_rows(given_dir, "pages")
    ]
    assert sort_rows(
        warc.archive_pages(spark, given_dir).collect()
    ) == reference_summary(rows)


@pytest.mark.usefixtures("tiny_sizes")
class TestOddPages:
    @pytest.mark.parametrize(
        "count", [0, 1, None], ids=["no page", "one empty page", "all"]
    )
    def test_resolves_revisit_records(self, spark, tmp_path, count):
        # Include payloads of 99 and 100 bytes, and one that mimics a record boundary.
        payloads = [
            *EDGE_CASE_TEXTS,
            "x" * 99,
            "é" * 50,
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4,
        ] * 2
        urls = [
            None,
            "",
            "http://example.org/a b\r\nWARC-Type: x",
            "https://example.org/é",
        ]
        rows = [
            (500 - n, urls[n % 4], html)
            for n, html in enumerate(payloads + [prose(1, 50)] * 30)
        ]
        rows = [*rows, rows[-1], rows[-2], (None, None, prose(1, 50))][:count]
        make_dataframe(spark, rows, PAGES_SCHEMA).write.parquet(
            f"{tmp_path}/pages.parquet"
        )

        assert sort_rows(
            warc.archive_pages(spark, str(tmp_path)).collect()
        ) == reference_summary(rows)


def test_dictionary_training_covers_markup_at_end_of_long_pages(spark, tmp_path):
    footer = f"<footer>{hashlib.shake_128(b'footer').hexdigest(1500)}</footer>"
    rows = [
        (n, f"http://example.org/{n}", f"<p>{prose(n, 4000)}</p>{footer}")
        for n in range(100)
    ]
    assert all(html.index(footer) > warc.SAMPLE_BYTES for _, _, html in rows)
    warc.write_warc(make_dataframe(spark, rows, PAGES_SCHEMA), str(tmp_path))

    content = next(tmp_path.glob("*.warc.zst")).read_bytes()
    _, size = struct.unpack_from("<II", content)
    compressor = zstandard.ZstdCompressor(
        6, zstandard.ZstdCompressionDict(content[8 : 8 + size])
    )
    assert (
        len(compressor.compress(footer.encode()))
        < len(zstandard.compress(footer.encode(), 6)) / 4
    )


def test_files_contain_dictionary_then_one_frame_per_record(spark, tmp_path):
    rows = [
        (
            n,
            f"http://example.org/{n}",
            f"<nav>{prose(0, 200)}</nav><p>{prose(n, 20)}</p>",
        )
        for n in range(1, 120)
    ]
    pages_df = make_dataframe(
        spark, [*rows, (200, "http://example.org/copy", rows[0][2])], PAGES_SCHEMA
    ).coalesce(1)
    warc.write_warc(
        pages_df,
        str(tmp_path),
        datetime(2025, 3, 1, tzinfo=UTC),
        dictionary_bytes=4096,
        file_bytes=16_000,
    )

    archives = sorted(tmp_path.glob("*.warc.zst"))
    records = []
    frame_sizes = []
    for archive in archives:
        content = archive.read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(content[8 : 8 + size])
        frames = content[8 + size :]
        assert (
            magic == 0x184D2A5D
            and zstandard.get_frame_parameters(frames).dict_id
            == dictionary.dict_id()
            != 0
        )
        while frames:
            decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
            records.append(decompressor.decompress(frames))
            frame_sizes.append(len(frames) - len(decompressor.unused_data))
            frames = decompressor.unused_data

    assert len(archives) > 1 and len(records) == 120
    assert all(
        record.startswith(b"WARC/1.1\r\n") and b"Date: 2025-03-01T00:00:00Z" in record
        for record in records
    )
    assert sum(frame_sizes) < 0.5 * sum(
        len(zstandard.compress(record)) for record in records
    )
    (revisit,) = [record for record in records if b"WARC-Type: revisit" in record]
    assert (
        b"WARC-Refers-To-Target-URI: http://example.org/1\r\n" in revisit
        and b"<nav>" not in revisit
    )

    # Files not in the manifest are ignored; a listed file missing its last record raises an error.
    (tmp_path / "pages-00000-stray.warc.zst").write_bytes(content)
    assert warc.read_warc(spark, str(tmp_path)).count() == 120
    archives[-1].write_bytes(content[: -frame_sizes[-1]])
    with pytest.raises(Exception, match="lacks 1 of its records"):
        warc.read_warc(spark, str(tmp_path)).count()


def test_failed_task_attempt_leaves_no_orphan_files(spark, tmp_path, monkeypatch):
    original_iter_rows = warc.iter_rows

    def iter_rows_then_fail_once(batches):
        yield from original_iter_rows(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure made up for the test.")

    pages_df = make_dataframe(
        spark,
        [(n, f"http://example.org/{n}", prose(n, 100)) for n in range(40)],
        PAGES_SCHEMA,
    ).coalesce(1)
    with monkeypatch.context() as patch:
        patch.setattr(warc, "iter_rows", iter_rows_then_fail_once)
        warc.write_warc(pages_df, str(tmp_path), dictionary_bytes=4096, file_bytes=8000)

    manifest_files = [
        row["file_name"] for row in read_table_rows(str(tmp_path), "files")
    ]
    assert len(manifest_files) > 1 and {path.name for path in tmp_path.iterdir()} == {
        *manifest_files,
        "files.parquet",
    }
    assert sorted(
        row.page_id for row in warc.read_warc(spark, str(tmp_path)).collect()
    ) == list(range(40))
