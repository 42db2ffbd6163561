"""Test helpers for comparing results and for reading and writing tables and files."""

import gzip
from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from contigrade.sources.store import read_table
from tests.awkward_tables import SCHEMAS

WHITESPACE = " \t\r\n"


def _sort_rows(rows) -> list[tuple]:
    """Sort by non-float values first, so that rounding errors can only affect the order of otherwise equal rows."""

    def sort_key(row: tuple) -> tuple[list[str], list[str]]:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value:.6g}" if isinstance(value, float) else "" for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_matches_sql(result: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the columns and rows DuckDB returns for ``sql`` on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        assert result.column_names == [column[0] for column in cursor.description]
        expected = _sort_rows(cursor.fetchall())

    actual = _sort_rows(zip(*[column.to_pylist() for column in result.columns]))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == [
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        ]


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_lines_by_accession(data_dir: str, table_name: str) -> dict[str, list[str]]:
    lines_by_acc = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, table_name), key=lambda row: row["line_no"]
    ):
        lines_by_acc[row["acc"]].append(row["line_text"])
    return dict(lines_by_acc)


def parse_fasta(lines: list[str]) -> list[tuple[str | None, str]]:
    """Parse FASTA lines into (header, sequence) pairs. The first pair holds any sequence before the first header."""
    records = [(None, [])]
    for line in lines:
        text = line.strip(WHITESPACE)
        if text.startswith(">"):
            records.append((text, []))
        else:
            records[-1][1].append(text)
    return [(header, "".join(sequence_lines)) for header, sequence_lines in records]


def read_contigs_by_accession(data_dir: str) -> dict[str, list[str]]:
    lines_by_acc = read_lines_by_accession(data_dir, "fasta_lines")
    contigs = {
        acc: [bases for _, bases in parse_fasta(lines) if bases]
        for acc, lines in lines_by_acc.items()
    }
    return {acc: sequences for acc, sequences in contigs.items() if sequences}


def read_output_lines(path: Path) -> list[str]:
    """Read the lines of a plain or gzipped file, or of the part files in a Spark output directory."""
    parts = sorted(path.glob("part-*")) if path.is_dir() else [path]
    content = b"".join(part.read_bytes() for part in parts)
    text = (gzip.decompress(content) if path.suffix == ".gz" else content).decode()
    assert text == "" or text.endswith("\n")
    return text.split("\n")[:-1]


def write_files(folder, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def read_folder_contents(root: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in root.rglob("*") if path.is_file()}


def read_loaded_lines(
    spark: SparkSession, data_dir: str, table_name: str = "fasta_lines"
) -> dict[str, list[str]]:
    """Read each accession's lines from a data folder, asserting that they are numbered consecutively from 1."""
    lines_by_acc = defaultdict(list)
    for acc, line_no, line_text in sorted(
        read_table(spark, data_dir, table_name).collect()
    ):
        lines_by_acc[acc].append(line_text)
        assert line_no == len(lines_by_acc[acc])
    return dict(lines_by_acc)
