"""Compare every job that has an exact result with its DuckDB SQL reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from contigrade.operators import (
    annotation,
    annotation_sql,
    artifacts,
    assembly,
    comparison,
    proteins,
    ranking,
    regions,
    reports_sql,
    sequence_sql,
    transfer,
)
from contigrade.sources import manifest, sources_sql
from tests.awkward_tables import write_tables
from tests.helpers import assert_matches_sql

SQL_BY_JOB = {
    manifest.manifest_resolve: sources_sql.MANIFEST_RESOLVE_SQL,
    manifest.manifest_validation: sources_sql.MANIFEST_VALIDATION_SQL,
    manifest.taxonomy_scan: sources_sql.TAXONOMY_SCAN_SQL,
    assembly.assembly_metrics: sequence_sql.ASSEMBLY_METRICS_SQL,
    assembly.light_assembly_stats: sequence_sql.LIGHT_ASSEMBLY_STATS_SQL,
    assembly.nx_curve: sequence_sql.NX_CURVE_SQL,
    assembly.cumulative_length_curve: sequence_sql.CUMULATIVE_LENGTH_CURVE_SQL,
    assembly.assembly_length_classes: sequence_sql.ASSEMBLY_LENGTH_CLASSES_SQL,
    assembly.assembly_gaps: sequence_sql.ASSEMBLY_GAPS_SQL,
    assembly.broken_scaffold_stats: sequence_sql.BROKEN_SCAFFOLD_STATS_SQL,
    assembly.gc_window_histogram: sequence_sql.GC_WINDOW_HISTOGRAM_SQL,
    comparison.duplicate_contigs: sequence_sql.DUPLICATE_CONTIGS_SQL,
    comparison.assembly_version_changes: sequence_sql.ASSEMBLY_VERSION_CHANGES_SQL,
    comparison.redundant_assembly_groups: sequence_sql.REDUNDANT_ASSEMBLY_GROUPS_SQL,
    annotation.feature_counts: annotation_sql.FEATURE_COUNTS_SQL,
    annotation.gene_model_stats: annotation_sql.GENE_MODEL_STATS_SQL,
    annotation.transcript_structure: annotation_sql.TRANSCRIPT_STRUCTURE_SQL,
    annotation.longest_isoforms: annotation_sql.LONGEST_ISOFORMS_SQL,
    annotation.annotation_validation: annotation_sql.ANNOTATION_VALIDATION_SQL,
    annotation.overlapping_genes: annotation_sql.OVERLAPPING_GENES_SQL,
    annotation.feature_coverage: annotation_sql.FEATURE_COVERAGE_SQL,
    annotation.feature_roots: annotation_sql.FEATURE_ROOTS_SQL,
    transfer.annotation_transfer: annotation_sql.ANNOTATION_TRANSFER_SQL,
    regions.gene_flanks: annotation_sql.GENE_FLANKS_SQL,
    proteins.protein_extraction: annotation_sql.PROTEIN_EXTRACTION_SQL,
    proteins.coding_model_completeness: annotation_sql.CODING_MODEL_COMPLETENESS_SQL,
    proteins.splice_site_counts: annotation_sql.SPLICE_SITE_COUNTS_SQL,
    proteins.annotation_qc: annotation_sql.ANNOTATION_QC_SQL,
    proteins.protein_hit_share: annotation_sql.PROTEIN_HIT_SHARE_SQL,
    proteins.transposon_evidence_classes: annotation_sql.TRANSPOSON_EVIDENCE_CLASSES_SQL,
    proteins.best_protein_hits: annotation_sql.BEST_PROTEIN_HITS_SQL,
    proteins.protein_families: annotation_sql.PROTEIN_FAMILIES_SQL,
    ranking.best_assembly_per_species: reports_sql.BEST_ASSEMBLY_PER_SPECIES_SQL,
    ranking.metric_outliers: reports_sql.METRIC_OUTLIERS_SQL,
    artifacts.expected_artifacts: reports_sql.EXPECTED_ARTIFACTS_SQL,
    artifacts.artifact_catalog: reports_sql.ARTIFACT_CATALOG_SQL,
    artifacts.artifact_gaps: reports_sql.ARTIFACT_GAPS_SQL,
    artifacts.disk_usage_rollup: reports_sql.DISK_USAGE_ROLLUP_SQL,
    artifacts.source_cleanup: reports_sql.SOURCE_CLEANUP_SQL,
    artifacts.layout_migration: reports_sql.LAYOUT_MIGRATION_SQL,
}


class EveryJob:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, data_dir):
        """Run the selected jobs concurrently, since a single job leaves most cores idle on tables this small."""
        jobs = [
            item.callspec.params["job"]
            for item in request.session.items
            if item.cls is cls
        ]
        pool = ThreadPoolExecutor(max_workers=6)
        yield {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
    def test_matches_sql(self, job, results, data_dir):
        assert_matches_sql(results[job].result(), SQL_BY_JOB[job], data_dir)


class TestGivenTables(EveryJob):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, given_dir):
        return given_dir


class TestAwkwardTablesInTinyBlocks(EveryJob):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, awkward_dir, tiny_sizes):
        return awkward_dir


class TestEmptyTables(EveryJob):
    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory):
        return write_tables(tmp_path_factory.mktemp("empty"))
