"""Test file ingestion: FASTA and GFF3 directories, downloads, and output from previous runs. All files are synthetic."""

import gzip
import random
import re
import zipfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyarrow import fs
from contigrade.sources.fasta import ingest_fasta
from contigrade.sources.files import list_files, write_text_files
from contigrade.sources.gff import ingest_gff3
from contigrade.sources.store import read_table
from tests.awkward_tables import random_bases
from tests.helpers import (
    read_lines_by_accession,
    parse_fasta,
    write_files,
    read_output_lines,
)


@pytest.mark.usefixtures("tiny_sizes")
class TestGenomeFiles:
    def test_fasta_ingest_is_consistent_across_split_gzipped_and_multipart_files(
        self, spark, awkward_dir, tmp_path
    ):
        lines = read_lines_by_accession(awkward_dir, "fasta_lines")["GCA_2.1"]
        text = "\n".join(lines)
        # The truncated and fake gzip files are intentionally corrupt.
        files = {
            "deep/er/plain é.fna": "\ufeff" + text,
            "zipped.fasta.gz": gzip.compress(text.encode()),
            "zipped.fna": ">second copy\nA",
            "cut_off.fa.gz": gzip.compress(text.encode())[:-500],
            "fake.fa.gz": ">x\nACGT",
            ".staging-1/draft.fna": ">x\nACGT",
            "empty.fna": "",
            "notes.txt": ">x\nACGT",
        }
        source_dir = write_files(tmp_path / "in", files)
        multipart_rows = [
            ("parts.fna.gz", line_no, line) for line_no, line in enumerate(lines)
        ]
        write_text_files(
            spark.createDataFrame(
                multipart_rows, "file_path string, line_no long, line_text string"
            ),
            source_dir,
        )

        contigs_df = ingest_fasta(spark, source_dir, str(tmp_path / "out"))

        expected_records = [
            (record_no, len(bases), bases.count("N") + bases.count("n"))
            for record_no, (_, bases) in enumerate(parse_fasta(lines))
            if bases
        ]
        actual = sorted(
            map(
                tuple,
                contigs_df.select("acc", "record_no", "length_bp", "n_bases").collect(),
            )
        )
        assert actual == [
            (acc, *record)
            for acc in ("parts", "plain é", "zipped")
            for record in expected_records
        ]
        warnings = dict(
            line.rsplit("/", 1)[1].split(": ")[:2]
            for line in read_output_lines(tmp_path / "out/warnings")
        )
        assert warnings == {
            "cut_off.fa.gz": "unreadable",
            "fake.fa.gz": "unreadable",
            "zipped.fna": "second copy",
        }

    def test_gff3_features_are_typed_and_malformed_lines_quarantined(
        self, spark, tmp_path
    ):
        lines = [
            "##gff-version 3",
            "s1\t.\tCDS\t1\t9\t1e2\t.\t2\t ID=a;Parent=;loose;Note=x;Note=a+b%3B 5% %CE%B1%FF%2541=\r",
            "s1\t.\tgene\t9\t1\t.\t+\t.\tID=b",
            "too\tshort",
            "",
            *[f"s1\tmaker\texon\t{start}\t999\t.\t+\t.\t." for start in range(2, 400)],
        ]
        source_dir = write_files(tmp_path / "in", {"GCA_1.1.gff3": "\n".join(lines)})
        features = (
            ingest_gff3(spark, source_dir, str(tmp_path / "out"))
            .orderBy("feature_no")
            .collect()
        )

        note = "a+b; 5% α�%41="
        assert tuple(features[0]) == (
            "GCA_1.1",
            1,
            "s1",
            None,
            "CDS",
            1,
            9,
            100.0,
            None,
            2,
            "a",
            None,
            note,
            3,
        )
        assert [(row.feature_no, row.start_pos) for row in features] == [
            (n, n) for n in range(1, 400)
        ]
        stored_features = pq.read_table(tmp_path / "out/features").sort_by("feature_no")
        assert dict(stored_features["attributes"][0].as_py()).keys() == {
            "ID",
            "Parent",
            "Note",
        }
        assert pq.read_table(tmp_path / "out/quarantine").sort_by(
            "reason"
        ).to_pylist() == [
            {"acc": "GCA_1.1", "line_text": lines[3], "reason": "not nine fields"},
            {
                "acc": "GCA_1.1",
                "line_text": lines[2],
                "reason": "start is 0 or after the end",
            },
        ]

    def test_preserves_line_order_with_sparse_line_numbers(self, spark, tmp_path):
        line_counts = {"short": 40, "long": 300}
        rows = [
            (name, (n - 3) * 10**9, str(n))
            for name, count in line_counts.items()
            for n in reversed(range(count))
        ]
        write_text_files(
            spark.createDataFrame(
                rows, "file_path string, line_no long, line_text string"
            ),
            str(tmp_path),
        )

        assert sorted(tmp_path.rglob("*")) == [tmp_path / "long", tmp_path / "short"]
        for name, count in line_counts.items():
            assert read_output_lines(tmp_path / name) == [str(n) for n in range(count)]

    def test_listing_includes_empty_and_hidden_files(self, spark, tmp_path):
        write_files(
            tmp_path,
            {
                "top/empty": "",
                "top/_x/.hidden": "ab",
                "top/a/b/c/d": "abc",
                "elsewhere/file": "x",
            },
        )
        listing_df = list_files(spark, str(tmp_path), ["top", "absent"]).select(
            "file_path", "size_bytes"
        )
        assert sorted(map(tuple, listing_df.collect())) == [
            ("top/_x/.hidden", 2),
            ("top/a/b/c/d", 3),
            ("top/empty", 0),
        ]


@pytest.fixture
def mirror_url(tmp_path):
    """Return the URL template of a local mock download service. Two of its packages are intentionally invalid."""
    genome = f">s1 chromosome 1\n{random_bases(random.Random(1), 600)}\n"
    annotation = "s1\t.\tgene\t1\t9\t.\t+\t.\tID=g\n"
    packages = {
        "GCA_1.1": {
            "data/a.fna": genome,
            "data/rna.fna": ">r\nA\n",
            "data/x.gff": annotation,
        },
        "GCA_2.1": {"README": "no sequence"},
        "GCA_escaping.1": {"../../outside.fna": ">x"},
    }
    write_files(tmp_path / "mirror", {"GCA_broken.1.zip": "not a zip file"})
    for acc, members in packages.items():
        with zipfile.ZipFile(tmp_path / f"mirror/{acc}.zip", "w") as package:
            for name, text in members.items():
                package.writestr(name, text)
    return (tmp_path / "mirror").as_uri() + "/{acc}.zip"
