"""DuckDB reference queries for the workflow and its dry run, used in tests to validate the Spark results."""

from contigrade.operators.annotation_sql import (
    CODING_MODEL_COMPLETENESS_SQL,
    COMPLETENESS_SCORES_SQL,
)
from contigrade.operators.reports_sql import ANCESTRY
from contigrade.operators.sequence_sql import ASSEMBLY_METRICS_SQL
from contigrade.sources.sources_sql import (
    GFF_CTES,
    LISTING_CTES,
    MANIFEST_CTES,
    TAXID_CTES,
)

RESUME_PLAN_SQL = f"""
WITH RECURSIVE {MANIFEST_CTES}, {LISTING_CTES},
rules(rule_name, reads, writes) AS (VALUES
    ('rename', ['source_fasta'], ['fasta', 'id_map']), ('rename_gff3', ['source_gff', 'id_map'], ['gff']),
    ('quast', ['fasta', 'gff'], ['metrics']), ('assembly_stats', ['fasta'], ['stats']),
    ('busco', ['fasta'], ['completeness']), ('gaqet', ['fasta', 'gff'], ['annotation']),
    ('compress', ['fasta', 'gff', 'metrics', 'stats', 'annotation', 'completeness'], ['fasta_gz', 'gff_gz'])),
newest_inputs AS (
    SELECT species, acc, rule_name, max(modified_at) AS input_at
    FROM listed JOIN rules ON list_contains(reads, file_kind)
    WHERE lineage IN (SELECT lineage FROM outputs) GROUP BY ALL),
tasks AS MATERIALIZED (
    SELECT species, acc, rule_name, lineage, reads, writes,
        CASE WHEN bool_or(file_path IS NULL) THEN 'missing' WHEN bool_or(incomplete) THEN 'incomplete'
            WHEN bool_or(input_at > modified_at) THEN 'stale' END AS own_reason
    FROM (FROM samples, rules JOIN outputs ON list_contains(writes, file_kind))
        LEFT JOIN listed USING (species, acc, file_kind, lineage)
            LEFT JOIN newest_inputs USING (species, acc, rule_name)
    GROUP BY ALL),
due AS (
    FROM tasks WHERE own_reason IS NOT NULL
    UNION SELECT t.* FROM due d JOIN tasks t ON t.species = d.species AND t.acc = d.acc
        AND list_has_any(t.reads, d.writes))
SELECT species, acc, rule_name, lineage, coalesce(own_reason, 'upstream') AS reason FROM due"""

GENOME_QC_RUN_SQL = f"""
WITH {MANIFEST_CTES}, {GFF_CTES},
gene_counts AS (
    SELECT acc, count(id) AS genes FROM (SELECT DISTINCT acc FROM gff_lines) LEFT JOIN genes USING (acc) GROUP BY acc)
SELECT species, acc,
    CASE WHEN num_contigs IS NULL THEN 'skipped' WHEN g.genes IS NULL THEN 'no_annotation' ELSE 'done' END AS status,
    num_contigs, total_length_bp, n50_bp, CASE WHEN num_contigs IS NOT NULL THEN g.genes END AS genes,
    max(c_pct) FILTER (lineage = 'embryophyta_odb10') AS embryophyta_complete_pct,
    max(c_pct) FILTER (lineage = 'viridiplantae_odb10') AS viridiplantae_complete_pct
FROM samples LEFT JOIN ({ASSEMBLY_METRICS_SQL}) USING (acc) LEFT JOIN gene_counts g USING (acc)
    LEFT JOIN ({COMPLETENESS_SCORES_SQL}) USING (species, acc)
GROUP BY ALL"""

ANNOTATION_REPORT_RUN_SQL = f"""
WITH RECURSIVE {MANIFEST_CTES}, {TAXID_CTES}, {GFF_CTES}, {ANCESTRY},
kingdoms AS (
    SELECT a.taxid, arg_min(ancestor, len(path)) AS kingdom FROM ancestry a JOIN taxa t ON t.taxid = a.ancestor
    WHERE taxon_rank = 'kingdom' GROUP BY ALL),
judged AS (
    SELECT acc, transcript_id, bool_or(own.kingdom = matched.kingdom) AS agrees
    FROM protein_hits JOIN transcripts USING (acc, transcript_id) JOIN accessions USING (acc)
        LEFT JOIN kingdoms own ON own.taxid::VARCHAR = accessions.taxid
        LEFT JOIN kingdoms AS matched ON matched.taxid = subject_taxid
    WHERE evalue <= 1e-5 GROUP BY ALL)
SELECT species, acc, taxid, (SELECT count(*) FROM genes WHERE acc = s.acc) AS genes,
    (SELECT count(*) FROM transcripts WHERE acc = s.acc) AS transcripts,
    (SELECT count(DISTINCT transcript_id) FROM pieces WHERE acc = s.acc AND type = 'five_prime_UTR') AS with_utr5,
    (SELECT count(DISTINCT transcript_id) FROM pieces WHERE acc = s.acc AND type = 'three_prime_UTR') AS with_utr3,
    coalesce(complete, 0) AS complete_models, (SELECT count(*) FROM judged WHERE acc = s.acc) AS with_hit,
    (SELECT count(*) FROM judged WHERE acc = s.acc AND agrees) AS consistent
FROM samples s JOIN accessions USING (acc) LEFT JOIN ({CODING_MODEL_COMPLETENESS_SQL}) USING (acc)
WHERE acc IN (SELECT acc FROM fasta_lines) AND acc IN (SELECT acc FROM gff_lines)"""
