"""Test genomic region extraction against slices of whole contigs. All sequences are synthetic."""

import random
import textwrap

import pytest
from contigrade.operators import regions
from contigrade.operators.regions import gene_flanks
from tests.awkward_tables import number_lines, write_tables
from tests.helpers import read_output_lines


def test_flanks_are_strand_aware_and_flag_gaps_and_contig_ends(spark, tmp_path):
    genes = [("s", 1, 3, "+"), ("s", 7, 8, "-"), ("other", 5, 6, ".")]
    gff = [
        f"{seqid}\t.\tgene\t{start}\t{end}\t.\t{strand}\t.\tID=g{start}"
        for seqid, start, end, strand in genes
    ]
    fasta = number_lines("a", [">s", "ATGcnA", "TTGA"])
    data_dir = write_tables(
        tmp_path / "data", fasta_lines=fasta, gff_lines=number_lines("a", gff)
    )

    assert sorted(
        gene_flanks(spark, data_dir, str(tmp_path), flank_bp=3).drop("acc").collect()
    ) == [
        ("g1", "downstream", "gap", "s", 4, 6, "+", 3, 1, 1),
        ("g1", "upstream", "contig_end", "s", None, None, "+", 0, 0, 0),
        ("g5", "downstream", "unplaced", "other", None, None, "+", 0, 0, 0),
        ("g5", "upstream", "unplaced", "other", None, None, "+", 0, 0, 0),
        ("g7", "downstream", "gap", "s", 4, 6, "-", 3, 1, 1),
        ("g7", "upstream", "contig_end", "s", 9, 10, "-", 2, 1, 0),
    ]
    assert read_output_lines(tmp_path / "fasta/a.fasta") == [
        *(">g1:downstream s:4-6(+)", "CNA"),
        *(">g7:upstream s:9-10(-)", "TC"),
        *(">g7:downstream s:4-6(-)", "TNG"),
    ]
    with pytest.raises(ValueError, match="at least one base"):
        gene_flanks(spark, data_dir, flank_bp=0)
