"""Tests for the files that jobs write as side outputs: genome files, result files, reports and logs."""

import zlib

import pytest

from contigrade.operators.artifacts import source_cleanup
from contigrade.operators.assembly import assembly_metrics, light_assembly_stats
from contigrade.operators.proteins import annotation_qc, protein_extraction
from contigrade.sources.manifest import manifest_resolve, taxonomy_scan
from tests.awkward_tables import START_TIME, number_lines, write_tables
from tests.helpers import read_output_lines


def make_file_versions(*files: tuple) -> list[tuple]:
    """Build file table rows from (species, accession, kind or rule, lineage, text) tuples."""
    return [
        (file_id, *file[:4], START_TIME, START_TIME, file[4])
        for file_id, file in enumerate(files)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write three synthetic samples: one complete, one without annotation, and one whose download failed."""
    annotation = [
        "##sequence-region s1 1 14",
        's1\t.\tgene\t1\t12\t.\t+\t.\tID=g1;Note="quoted"\r',
        "s1\t.\tmRNA\t1\t12\t.\t+\t.\tID=t1;Parent=g1",
        "s1\t.\tCDS\t1\t4\t.\t+\t0\tParent=t1",
        "s1\t.\tCDS\t8\t12\t.\t+\t2\tParent=t1",
        "s9\t.\tmRNA\t1\t5\t.\t-\t.\tID=t2",
    ]
    genome = [
        ">s1 chromosome 1",
        "ATGGnn\r",
        "NCCTAAGG",
        "",
        ">empty",
        ">s2\tx",
        "GG",
        ">s1 again",
        "AAAA",
    ]
    return write_tables(
        tmp_path_factory.mktemp("three_samples"),
        manifest_lines=list(
            enumerate(
                [
                    "Ze_a\tGCA_1.1\tNA\tZa",
                    "Ab<b>\tGCA_2.1",
                    "stray line",
                    "Ab<b>\tGCA_3.1",
                ],
                1,
            )
        ),
        taxonomy_files=[
            ("Ze_a", '{"taxid": 1, "taxid": 2}'),
            ("Ab<b>", '{"taxid": 3, "weight": NaN}'),
        ],
        fasta_lines=number_lines("GCA_1.1", genome)
        + number_lines("GCA_2.1", [">c", "A"] * 1000),
        gff_lines=number_lines("GCA_1.1", annotation),
        qc_files=make_file_versions(
            ("Ze_a", "GCA_1.1", "metrics", None, "Total length\t2500000\nN50\t7"),
            (
                "Ze_a",
                "GCA_1.1",
                "completeness",
                "plants_odb10",
                "C:98.6%[S:98%,D:0.6%],F:0.6%,M:0.8%,n:1614",
            ),
            (
                "Ze_a",
                "GCA_1.1",
                "annotation",
                None,
                'BUSCO\tGenes\tgenes\n9\tNA\t"5"\n8\t7\n',
            ),
            ("Ab<b>", "GCA_2.1", "annotation", None, "Genes\tSpecies\n3\tstated\n"),
            ("Ab<b>", "GCA_3.1", "annotation", None, "Genes\n1\t2\n"),
        ),
        benchmark_files=make_file_versions(
            ("Ze_a", "GCA_1.1", "quast", None, "s\tcpu_time\n59.6\t90061.2\n0.1\tNA\n"),
            ("Ze_a", "GCA_1.1", "rename", None, "s\tcpu_time\n1\t-\n"),
        ),
        artifacts=[
            ("run/results/x", 1_234_567_890, START_TIME, False),
            ("downloads/x", 5, START_TIME, False),
        ],
        markers=[(marker_id, "plants_odb10", 10.0, 10) for marker_id in range(3)],
        marker_hits=[
            ("GCA_1.1", 0, "s1", 1, 9, "+", 10.0, 10),
            ("GCA_1.1", 1, "s1", 1, 9, "+", 10.0, 9),
        ],
        protein_hits=[("GCA_1.1", "t1", "Uni.Ref", "s", None, None, None, 0.0, None)],
    )


def test_writes_metrics_and_statistics_files(spark, data_dir, tmp_path):
    assembly_metrics(spark, data_dir, str(tmp_path), min_contig_bp=4)
    metrics = dict(
        line.split("\t") for line in read_output_lines(tmp_path / "metrics/GCA_1.1.tsv")
    )
    assert metrics == {
        **{
            "Assembly": "GCA_1.1",
            "Total length": "18",
            "# contigs": "2",
            "Largest contig": "14",
            "GC (%)": "40.00",
        },
        **{"N50": "14", "N75": "14", "N90": "4", "L50": "1", "L75": "1", "L90": "2"},
    }
    assert read_output_lines(tmp_path / "metrics/GCA_2.1.tsv")[1:] == [
        "Total length\t0",
        "# contigs\t0",
    ]

    light_assembly_stats(spark, data_dir, str(tmp_path))
    lines = read_output_lines(tmp_path / "stats/GCA_1.1.txt")
    assert lines[1] == "sum = 20, n = 3, ave = 6.67, largest = 14"
    assert lines[-3:] == ["N100 = 2, n = 3", "N_count = 3", "Gaps = 1"]


def test_annotation_qc_runs_only_selected_analyses(spark, data_dir, tmp_path):
    result_df = annotation_qc(
        spark, data_dir, str(tmp_path), analyses=["homology"], db_tags=["Uni.Ref"]
    )
    assert result_df.toArrow().to_pylist() == [
        {"species": "Ze_a", "acc": "GCA_1.1", "uni_ref_pct": 50.0}
    ]
    statistics = read_output_lines(tmp_path / "stats/Ze_a/GCA_1.1.tsv")
    assert statistics == ["Accession\tProteinsWithUni.RefHits (%)", "GCA_1.1\t50.00"]
    assert sorted(read_output_lines(tmp_path / "skipped")) == [
        "Ab<b>/GCA_2.1 skipped: no annotation",
        "Ab<b>/GCA_3.1 skipped: no FASTA",
    ]
    with pytest.raises(ValueError, match="Unknown analyses"):
        annotation_qc(spark, data_dir, analyses=["astrology"])


def test_writes_protein_fasta(spark, data_dir, tmp_path):
    protein_extraction(spark, data_dir, str(tmp_path))
    assert read_output_lines(tmp_path / "fasta/GCA_1.1.faa") == [">t1", "MA"]


def test_single_field_manifest_lines_warn_by_default_and_raise_in_strict_mode(
    spark, data_dir, tmp_path
):
    assert manifest_resolve(spark, data_dir, str(tmp_path)).count() == 3
    assert read_output_lines(tmp_path / "warnings") == [
        "line 3 has only one field: stray line"
    ]
    with pytest.raises(ValueError, match="only one field"):
        manifest_resolve(spark, data_dir, strict=True)


def test_taxonomy_scan_requires_strict_json_and_keeps_last_duplicate_key(
    spark, data_dir
):
    rows = sorted(map(tuple, taxonomy_scan(spark, data_dir).collect()))
    assert rows == [("Ab<b>", 2, "unreadable", None), ("Ze_a", 1, "ok", "2")]


@pytest.mark.parametrize(
    ("keep_source", "keeps"), [(True, True), ("YES", True), ("1", True), ("no", False)]
)
def test_keep_source_setting(spark, awkward_dir, keep_source, keeps):
    assert source_cleanup(spark, awkward_dir, keep_source).isEmpty() == keeps
