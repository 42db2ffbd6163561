"""Tests for incremental loads into a data folder. All genomes and corrupt files are synthetic."""

import gzip
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import array, col, inline, lit, struct
from contigrade.sources import store
from contigrade.sources.store import DataFolder, LoadTransaction, loading, read_table
from tests.awkward_tables import number_lines, write_tables
from tests.helpers import read_loaded_lines


def write_accession_lines(transaction: LoadTransaction, **texts: str) -> None:
    """Replace each given accession's rows in ``fasta_lines`` with a single line of text."""
    lines_df = transaction.spark.range(1, numPartitions=1).select(
        inline(
            array(
                *[
                    struct(lit(acc), col("id") + 1, lit(text))
                    for acc, text in texts.items()
                ]
            )
        )
    )
    lines_df = lines_df.toDF("acc", "line_no", "line_text")
    transaction.replace_accessions(
        "fasta_lines", lines_df, accessions=lines_df.toDF("acc", "rows", "fingerprint")
    )


def test_replacing_or_reading_an_accession_touches_only_its_bucket(spark, tmp_path):
    texts = {f"a{i}": "old" for i in range(60)}
    for batch in (texts, {"a7": "new"}):
        with loading(spark, str(tmp_path)) as transaction:
            write_accession_lines(transaction, **batch)
    previous = DataFolder(spark, str(tmp_path), load_no=1)
    current = DataFolder(spark, str(tmp_path))

    previous_files, current_files = (
        set(snapshot.read("fasta_lines").inputFiles())
        for snapshot in (previous, current)
    )
    assert (
        len(previous_files) == store.MIN_BUCKETS
        and len(previous_files - current_files) == 1
    )
    pruned_df = current.read(
        "fasta_lines", current.buckets_of(spark.range(1).select(lit("a7").alias("acc")))
    )
    assert (
        set(pruned_df.inputFiles()) == current_files - previous_files
        and ("a7", 1, "new") in pruned_df.collect()
    )

    superseded = current.superseded_folders()
    assert len(superseded) == 2 and not any(
        f"{folder}/" in file for folder in superseded for file in current_files
    )
    assert read_loaded_lines(spark, str(tmp_path)) == {
        acc: [text] for acc, text in (texts | {"a7": "new"}).items()
    }


def test_compacts_small_loads_and_migrates_plain_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_WRITES", 3)
    monkeypatch.setattr(store, "MIN_BUCKETS", 1)
    monkeypatch.setattr(store, "ROWS_PER_BUCKET", 2)
    data_dir = write_tables(
        tmp_path,
        fasta_lines=[
            ("plain", 1, "x"),
            ("plain", 2, "y"),
            *number_lines("a0", ["old"]),
        ],
    )
    for i in range(4):
        with loading(spark, data_dir) as transaction:
            write_accession_lines(transaction, **{f"a{i}": "z"})

    catalog = DataFolder(spark, data_dir).catalog("fasta_lines").collect()
    assert {row.acc: row.last_load for row in catalog} == {
        "plain": 1,
        "a0": 1,
        "a1": 2,
        "a2": 3,
        "a3": 4,
    }
    assert len({row.folder for row in catalog}) <= 3
    assert read_loaded_lines(spark, data_dir) == {"plain": ["x", "y"]} | {
        f"a{i}": ["z"] for i in range(4)
    }
