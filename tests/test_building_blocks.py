"""Unit tests for shared components: FASTA segmentation (against pure Python) and small text expressions."""

import itertools
import random
import re

import pytest
from contigrade.operators.assembly import compute_report_metrics
from contigrade.sources import fasta
from tests.awkward_tables import number_lines, write_tables
from tests.helpers import parse_fasta


class TestRandomFastaFiles:
    """Split hundreds of tiny files into three-line blocks to cover every block boundary case for records and gaps."""

    @pytest.fixture(autouse=True)
    def minute_blocks(self, monkeypatch):
        monkeypatch.setattr(fasta, "BLOCK_LINES", 3)
        monkeypatch.setattr(fasta, "TILE_BP", 5)

    @pytest.fixture(scope="class")
    @classmethod
    def files(cls) -> dict[str, list[str]]:
        rng = random.Random(7)
        lines = ["N", "nN", "N", "", "", "AN", "Nc", "G", "ANNtNACGTACGN", ">h"]
        return {f"a{i}": rng.choices(lines, k=rng.randint(1, 30)) for i in range(400)}

    @pytest.fixture(scope="class")
    @classmethod
    def contigs(cls, files) -> dict[tuple[str, int], str]:
        records = {acc: enumerate(parse_fasta(lines)) for acc, lines in files.items()}
        return {
            (acc, record_no): bases.upper()
            for acc in records
            for record_no, (_, bases) in records[acc]
            if bases
        }

    @pytest.fixture(scope="class", params=["in order", "shuffled"])
    @classmethod
    def fasta_lines(cls, request, spark, tmp_path_factory, files):
        rows = [row for acc, lines in files.items() for row in number_lines(acc, lines)]
        if request.param == "shuffled":
            random.Random(8).shuffle(rows)
        data_dir = write_tables(tmp_path_factory.mktemp("random"), fasta_lines=rows)
        return spark.read.parquet(f"{data_dir}/fasta_lines.parquet")

    def test_gaps(self, fasta_lines, contigs):
        gaps_df = fasta.locate_gaps(fasta.compute_part_stats(fasta_lines)).select(
            "acc", "record_no", "gap_end", "gap_bp"
        )
        expected = [
            (*key, gap.end(), len(gap[0]))
            for key in contigs
            for gap in re.finditer("N+", contigs[key])
        ]
        assert sorted(map(tuple, gaps_df.collect())) == sorted(expected)

    def test_overlapping_tiles(self, fasta_lines, contigs):
        expected = [
            (*key, start // 5, len(bases), bases[start : start + 7])
            for key, bases in contigs.items()
            for start in range(0, len(bases), 5)
        ]
        assert sorted(
            map(tuple, fasta.split_into_tiles(fasta_lines, overlap_bp=2).collect())
        ) == sorted(expected)

    def test_nx_and_lx_with_many_equal_lengths(self, fasta_lines, files, contigs):
        rows = compute_report_metrics(
            fasta.parse_fasta_records(fasta_lines), min_contig_bp=2
        ).collect()
        assert sorted(row.acc for row in rows) == sorted(files)
        for row in rows:
            lengths = sorted(
                (len(bases) for key, bases in contigs.items() if key[0] == row.acc),
                reverse=True,
            )
            lengths = [length for length in lengths if length >= 2]
            for pct in (50, 75, 90):
                running_totals = enumerate(itertools.accumulate(lengths), 1)
                candidates = [
                    (lengths[rank - 1], rank)
                    for rank, total in running_totals
                    if total * 100 >= sum(lengths) * pct
                ]
                assert (row[f"n{pct}_bp"], row[f"l{pct}"]) == (
                    candidates[0] if candidates else (None, None)
                )
