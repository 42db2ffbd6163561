"""DuckDB reference queries for the result, benchmark and file listing jobs, used in tests to verify Spark output."""

from contigrade.sources.sources_sql import (
    LINEAGES,
    LISTING_CTES,
    MANIFEST_CTES,
    NUMBER_PATTERN,
    RESULTS_CTES,
    SCORE_LINE_PATTERN,
    TAXID_CTES,
    get_cell,
    parse_number,
    extract_score,
    trim,
    build_tsv_ctes,
    upper,
)

# Maps each report column to its source metric name.
METRIC_NAMES = {
    "total_length_bp": "Total length",
    "num_contigs": "# contigs",
    "largest_contig_bp": "Largest contig",
    "n50_bp": "N50",
    "n75_bp": "N75",
    "n90_bp": "N90",
    "l50": "L50",
    "l75": "L75",
    "l90": "L90",
    "gc_pct": "GC (%)",
}


def sample_metric_sql(metric_name: str) -> str:
    """Build a subquery for a metric of sample ``s``: ``NA`` if the metric is missing, null if the file is missing."""
    return f"""(
        SELECT coalesce(value_text, 'NA') FROM metrics_files f LEFT JOIN metrics m
            ON m.file_id = f.file_id AND m.metric_name = '{metric_name}'
        WHERE f.species = s.species AND f.acc = s.acc)"""


def sample_score_sql(lineage_label: str, score_name: str) -> str:
    """Build a subquery for a completeness score of the sample aliased as ``s``."""
    return f"""(
        SELECT {extract_score("file_text", score_name)} FROM summaries f
        WHERE f.species = s.species AND f.acc = s.acc AND f.lineage = '{lineage_label}_odb10')"""


def format_duration_sql(seconds: str) -> str:
    return f"""CASE WHEN {seconds} >= 0 THEN printf('%dh %dm %ds', floor({seconds})::BIGINT // 3600,
        floor({seconds})::BIGINT // 60 % 60, round_even(({seconds} % 60)::DOUBLE, 0)::BIGINT) END"""


def annotation_table_sql(identity_cols: str) -> str:
    """Build the ``report_columns`` and ``report_cells`` CTEs, adding any missing ``identity_cols``."""
    return f"""{MANIFEST_CTES}, {RESULTS_CTES},
{build_tsv_ctes("entries JOIN current_results USING (species, acc) WHERE kind = 'annotation'", "annotation")},
headings AS (
    SELECT line_no, unnest(names) AS column_name, unnest(range(len(names))) AS place
    FROM (SELECT line_no, [n FOR n IN [{identity_cols}]::VARCHAR[] IF NOT list_contains(header, n)] || header AS names
        FROM annotation_files WHERE readable)),
report_columns AS (
    SELECT column_name, (row_number() OVER (ORDER BY min((line_no, place))))::INT AS column_no FROM headings
    GROUP BY 1),
report_cells AS (
    SELECT line_no, row_no, column_no, column_name,
        CASE WHEN list_contains(header, column_name) THEN {get_cell("column_name")}
            WHEN list_contains([{identity_cols}], column_name) THEN CASE column_name WHEN 'Species' THEN species ELSE acc END
        END AS cell
    FROM annotation_rows, report_columns)"""


JOBS = f"""
benchmark_versions AS (
    SELECT *, row_number() OVER (PARTITION BY species, acc, rule_name, lineage ORDER BY written_at DESC,
        file_id DESC) = 1
        AS is_current
    FROM (SELECT DISTINCT * FROM benchmark_files)),
{build_tsv_ctes("benchmark_versions", "job")},
jobs AS (
    SELECT *, {get_cell("'cpu_time'")} AS cpu_cell, {get_cell("'s'")} AS wall_cell, {get_cell("'max_rss'")} AS rss_cell,
        {parse_number("cpu_cell")} AS cpu, {parse_number("wall_cell")} AS wall
    FROM job_rows)"""

SIZED_JOBS = f"""{RESULTS_CTES}, {JOBS},
sized_jobs AS (
    SELECT species, acc, rule_name, cpu, {parse_number("value_text")} AS size_bp FROM jobs JOIN metrics USING (species, acc)
    WHERE is_current AND cpu IS NOT NULL AND metric_name = 'Total length' AND size_bp > 0)"""

ANCESTRY = """
ancestry(taxid, ancestor, path) AS (
    SELECT taxid, taxid, [taxid] FROM taxa
    UNION ALL
    SELECT a.taxid, p.taxid, list_append(path, p.taxid)
    FROM ancestry a JOIN taxa t ON t.taxid = a.ancestor JOIN taxa p ON p.taxid = t.parent_taxid
    WHERE NOT list_contains(path, p.taxid))"""

METRIC_COLUMNS = ", ".join(
    f"{sample_metric_sql(name)} AS {column}" for column, name in METRIC_NAMES.items()
)
SCORE_COLUMNS = ", ".join(
    f"{sample_score_sql(label, name)} AS {label}_{name}"
    for label in ("embryophyta", "viridiplantae")
    for name in "csdfmn"
)
IDENTITY_COLUMNS = "'Species', 'Accession'"

ASSEMBLY_REPORT_SQL = f"""
WITH {MANIFEST_CTES}, {RESULTS_CTES} SELECT line_no, species, acc, {METRIC_COLUMNS}, {SCORE_COLUMNS} FROM entries s"""

ANNOTATION_REPORT_SQL = (
    f"WITH {annotation_table_sql(IDENTITY_COLUMNS)} FROM report_cells"
)

MERGE_ANNOTATION_STATS_SQL = f"WITH {annotation_table_sql('')} FROM report_cells"

ANNOTATION_COLUMN_GROUPS_SQL = f"""
WITH {annotation_table_sql(IDENTITY_COLUMNS)},
grouped AS (
    SELECT *, {upper("column_name")} AS u,
        CASE WHEN column_name IN ({IDENTITY_COLUMNS}, 'NCBI_TaxID', 'Assembly_Version', 'Annotation_Version') THEN 'General'
            WHEN contains(u, 'BUSCO') THEN 'BUSCO' WHEN contains(u, 'PSAURON') THEN 'PSAURON'
            WHEN contains(u, 'DETENGA') THEN 'DETENGA' WHEN contains(u, 'OMARK') THEN 'OMARK'
            WHEN regexp_matches(u, 'PROTEIN|TREMBL|SWISSPROT') THEN 'PROTHOMOLOGY' ELSE 'AGAT' END AS group_name,
        list_position(['General', 'AGAT', 'BUSCO', 'PSAURON', 'DETENGA', 'OMARK', 'PROTHOMOLOGY'],
            group_name) AS group_no
    FROM report_columns)
SELECT column_name, group_name, (row_number() OVER (ORDER BY group_no, column_no))::INT AS display_no,
    (count(*) OVER (PARTITION BY group_name))::INT AS group_columns
FROM grouped"""

REPORT_SORT_RANKS_SQL = f"""
WITH {MANIFEST_CTES}, {RESULTS_CTES},
cells AS (
    SELECT line_no, metric_name, acc,
        CASE WHEN file_id IS NOT NULL THEN coalesce({trim("value_text")}, 'NA') END AS cell,
        regexp_extract(cell, '^{NUMBER_PATTERN}') AS lead_in, {parse_number("lead_in")} AS sort_value
    FROM (SELECT *, unnest({list(METRIC_NAMES.values())}) AS metric_name FROM entries)
        LEFT JOIN metrics_files USING (species, acc) LEFT JOIN metrics USING (species, acc, file_id, metric_name))
SELECT * EXCLUDE (lead_in), row_number() OVER (
    PARTITION BY metric_name ORDER BY sort_value NULLS LAST, CASE WHEN sort_value IS NULL THEN cell END NULLS LAST,
    line_no
    ) AS sort_rank
FROM cells"""

ASSEMBLY_SIZE_SERIES_SQL = f"""
WITH {MANIFEST_CTES}, {RESULTS_CTES}
SELECT row_number() OVER (ORDER BY line_no) AS bar_no, acc, replace(species, '_', ' ') AS label,
    {parse_number("stated")} / 1e6 AS size_mb
FROM (SELECT *, {sample_metric_sql("Total length")} AS stated FROM entries s)"""

ANNOTATION_PLOT_SERIES_SQL = f"""
WITH {annotation_table_sql("")},
figures AS (
    SELECT DISTINCT species, acc, column_name, coalesce({parse_number("cell")}, {extract_score("cell", "c")}) AS figure
    FROM report_cells JOIN entries USING (line_no)
    WHERE row_no = 1 AND column_name NOT IN ({IDENTITY_COLUMNS}, 'NCBI_TaxID', 'Assembly_Version', 'Annotation_Version'))
SELECT *, (figure - min(figure) OVER c) / nullif(max(figure) OVER c - min(figure) OVER c, 0) AS scaled
FROM figures WHERE figure IS NOT NULL WINDOW c AS (PARTITION BY column_name)"""

COMPLETENESS_SUMMARIES_SQL = f"""
WITH {RESULTS_CTES}
SELECT file_id, species, acc, lineage, regexp_replace(lineage, '_odb[0-9]+$', '') AS label,
    CASE WHEN file_text IS NULL THEN 'placeholder' WHEN regexp_matches(file_text, '{SCORE_LINE_PATTERN}') THEN 'ok'
        ELSE 'no_scores' END AS status,
    {", ".join(f"{extract_score('file_text', name)} AS {name}_pct" for name in "csdfm")}, {extract_score("file_text", "n")} AS n
FROM summaries"""

COMPLETENESS_SHORTFALL_SQL = f"""
WITH {MANIFEST_CTES}, {RESULTS_CTES}, {build_tsv_ctes("current_results WHERE kind = 'annotation'", "annotation")},
pairs AS (
    SELECT species, acc, s.lineage, s.file_text AS summary, {get_cell("'Annotation_BUSCO_' || s.lineage")} AS stated
    FROM samples JOIN summaries s USING (species, acc) JOIN annotation_rows USING (species, acc)
    WHERE row_no = 1 AND s.lineage IN ({LINEAGES}))
SELECT species, acc, lineage, {extract_score("summary", "c")} AS assembly_pct, {extract_score("stated", "c")} AS annotation_pct,
    assembly_pct - annotation_pct AS shortfall
FROM pairs WHERE shortfall IS NOT NULL"""

BEST_ASSEMBLY_PER_SPECIES_SQL = f"""
WITH {MANIFEST_CTES}, {RESULTS_CTES},
stated AS (
    SELECT *, {sample_score_sql("embryophyta", "c")} AS complete_pct, {sample_metric_sql("N50")} AS n50 FROM samples s)
SELECT species, acc, complete_pct, {parse_number("n50")} AS n50_bp, count(*) OVER (PARTITION BY species) AS candidates
FROM stated
QUALIFY row_number() OVER (PARTITION BY species ORDER BY complete_pct DESC NULLS LAST, n50_bp DESC NULLS LAST,
    acc) = 1"""

METRIC_OUTLIERS_SQL = f"""
WITH {MANIFEST_CTES}, {RESULTS_CTES},
stated AS (
    SELECT species, acc, metric_name, {parse_number("value_text")} AS metric_value
    FROM samples JOIN metrics USING (species, acc)
    WHERE metric_name IN ('Total length', 'GC (%)') AND metric_value IS NOT NULL),
centred AS (
    SELECT *, median(metric_value) OVER g AS species_median FROM stated
    WINDOW g AS (PARTITION BY species, metric_name) QUALIFY count(*) OVER g >= 3),
spread AS (
    SELECT *, median(abs(metric_value - species_median)) OVER (PARTITION BY species, metric_name) AS mad FROM centred)
SELECT *, 0.6745 * (metric_value - species_median) / nullif(mad, 0) AS robust_z,
    coalesce(abs(robust_z) > 3.5, false) AS outlier
FROM spread"""

TAXON_ROLLUP_SQL = f"""
WITH RECURSIVE {MANIFEST_CTES}, {TAXID_CTES}, {RESULTS_CTES}, {ANCESTRY},
scored_samples AS (SELECT *, {sample_score_sql("embryophyta", "c")} AS c FROM samples s)
SELECT t.taxid, taxon_rank, taxon_name, count(*) AS samples, count(DISTINCT species) AS species_count,
    count(c) AS scored,
    avg(c) AS mean_complete_pct
FROM scored_samples JOIN accessions USING (acc) JOIN ancestry a ON a.taxid::VARCHAR = accessions.taxid
    JOIN taxa t ON t.taxid = a.ancestor
GROUP BY ALL"""

TAXONOMIC_CONSISTENCY_SQL = f"""
WITH RECURSIVE {MANIFEST_CTES}, {TAXID_CTES}, {ANCESTRY},
kingdoms AS (
    SELECT a.taxid, arg_min(ancestor, len(path)) AS kingdom FROM ancestry a JOIN taxa t ON t.taxid = a.ancestor
    WHERE taxon_rank = 'kingdom' GROUP BY ALL),
judged AS (
    SELECT acc, own.kingdom AS kingdom_taxid, transcript_id, bool_or(own.kingdom = matched.kingdom) AS agrees
    FROM protein_hits JOIN accessions USING (acc) LEFT JOIN kingdoms own ON own.taxid::VARCHAR = accessions.taxid
        LEFT JOIN kingdoms AS matched ON matched.taxid = subject_taxid
    WHERE evalue <= 1e-5 GROUP BY ALL)
SELECT acc, kingdom_taxid, count(*) AS proteins, count(*) FILTER (agrees) AS consistent,
    count(*) FILTER (NOT agrees) AS contaminant, count(*) FILTER (agrees IS NULL) AS unplaced,
    100 * contaminant / proteins AS contaminant_pct
FROM judged GROUP BY acc, kingdom_taxid"""

PROTEIN_TAXON_COMPOSITION_SQL = f"""
WITH RECURSIVE {ANCESTRY},
families AS (
    SELECT a.taxid AS subject_taxid, t.taxid, taxon_name FROM ancestry a JOIN taxa t ON t.taxid = a.ancestor
    WHERE taxon_rank = 'family' QUALIFY row_number() OVER (PARTITION BY a.taxid ORDER BY len(path)) = 1),
best AS (
    FROM protein_hits WHERE evalue <= 1e-5
    QUALIFY row_number() OVER (PARTITION BY acc, transcript_id ORDER BY evalue, subject_taxid NULLS LAST) = 1)
SELECT acc, taxid, taxon_name, count(*) AS proteins, 100 * count(*) / sum(count(*)) OVER (PARTITION BY acc) AS share_pct
FROM best LEFT JOIN families USING (subject_taxid) GROUP BY acc, taxid, taxon_name"""

BENCHMARK_INGEST_SQL = f"""
WITH {JOBS}
SELECT file_id, row_no, species, acc, rule_name, lineage, cpu AS cpu_s, wall AS wall_s,
    {parse_number("rss_cell")} AS max_rss_mb,
    {format_duration_sql("wall")} AS wall_text
FROM jobs WHERE is_current"""

BENCHMARK_QUARANTINE_SQL = f"""
WITH {JOBS}
SELECT file_id, 0::BIGINT AS row_no, 'unreadable' AS problem, species, acc, rule_name, NULL::VARCHAR AS cell
FROM job_files
    WHERE is_current AND file_text <> '' AND NOT readable
UNION ALL SELECT file_id, row_no, 'bad_cpu', species, acc, rule_name, cpu_cell FROM jobs
    WHERE is_current AND cpu_cell IS NOT NULL AND cpu IS NULL
UNION ALL SELECT file_id, row_no, 'bad_wall', species, acc, rule_name, wall_cell FROM jobs
    WHERE is_current AND wall_cell IS NOT NULL AND wall IS NULL"""

USAGE_REPORT_SQL = f"""
WITH {MANIFEST_CTES}, {JOBS},
planned AS (
    SELECT file_id FROM job_files JOIN samples USING (species, acc)
    WHERE is_current AND (rule_name = 'busco' AND lineage IN ({LINEAGES}) OR lineage IS NULL
        AND rule_name IN ('download', 'rename', 'rename_gff3', 'quast', 'assembly_stats', 'gaqet', 'compress'))),
failures AS (FROM ({BENCHMARK_QUARANTINE_SQL}) JOIN planned USING (file_id)),
counted AS (
    SELECT cpu::DECIMAL(30, 9) AS cpu, wall::DECIMAL(30, 9) AS wall,
        file_id NOT IN (SELECT file_id FROM failures) AS sound
    FROM jobs JOIN planned USING (file_id)
    WHERE file_id NOT IN (SELECT file_id FROM failures WHERE problem = 'bad_cpu')),
totals AS (
    SELECT count(*) FILTER (sound) AS n, coalesce(sum(cpu), 0) AS cpu, coalesce(sum(wall) FILTER (sound), 0) AS wall
    FROM counted)
SELECT n AS jobs, (SELECT count(DISTINCT file_id) FROM failures) AS failed_files, cpu::DOUBLE AS cpu_s,
    wall::DOUBLE AS wall_s,
    {format_duration_sql("cpu")} AS cpu_text, {format_duration_sql("wall")} AS wall_text, cpu_s / 3600 * 10 / 1000 AS energy_kwh,
    475 * energy_kwh AS co2_g,
    (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM artifacts
        WHERE starts_with(file_path, 'run/results/')) AS disk_bytes
FROM totals"""

USAGE_ROLLUP_SQL = f"""
WITH {JOBS},
totals AS (
    SELECT ['rule_species', 'rule', 'species', 'total'][grouping(rule_name, species) + 1] AS scope, rule_name, species,
        count(*) AS jobs, coalesce(sum(cpu), 0) AS cpu_s, coalesce(sum(wall), 0) AS wall_s,
        coalesce(sum(cpu) FILTER (NOT is_current), 0) AS superseded_cpu_s
    FROM jobs GROUP BY CUBE (rule_name, species))
SELECT * REPLACE (coalesce(rule_name, '') AS rule_name, coalesce(species, '') AS species),
    cpu_s / 3600 * 10 / 1000 AS energy_kwh, 475 * energy_kwh AS co2_g
FROM totals"""

COST_PER_GIGABASE_SQL = f"""
WITH {SIZED_JOBS}
SELECT rule_name, count(*) AS genomes, sum(size_bp) / 1e9 AS gigabases, sum(cpu) / 3600 AS cpu_hours,
    cpu_hours / gigabases AS cpu_hours_per_gb, cpu_hours_per_gb * 10 / 1000 * 475 AS co2_g_per_gb
FROM (SELECT rule_name, species, acc, size_bp, sum(cpu) AS cpu FROM sized_jobs GROUP BY ALL) GROUP BY rule_name"""

CPU_TIME_MODEL_SQL = f"""
WITH {SIZED_JOBS}
SELECT rule_name, count(*) AS observations, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
    CASE WHEN count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r2, exp(intercept + slope * ln(1000)) AS cpu_s_at_1gb
FROM (SELECT rule_name, ln(size_bp / 1e6) AS x, ln(cpu) AS y FROM sized_jobs WHERE cpu >= 1)
GROUP BY rule_name HAVING count(DISTINCT x) >= 2"""

PEAK_RUNNING_JOBS_SQL = f"""
WITH {JOBS},
runs AS (
    SELECT file_id, written_at - to_seconds(ceil(wall)) AS began, written_at AS ended FROM jobs
    WHERE row_no = 1 AND wall > 0 AND wall <= 31 * 86400),
in_hours AS (SELECT *, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS clock_hour FROM runs),
readings AS (
    SELECT clock_hour, a.file_id, count(*) AS running FROM in_hours a JOIN in_hours b USING (clock_hour)
    WHERE b.began <= greatest(a.began, clock_hour) AND greatest(a.began, clock_hour) < b.ended GROUP BY ALL)
SELECT clock_hour::DATE AS run_date, hour(clock_hour)::INT AS run_hour, count(*) AS executions,
    max(running) AS peak_running
FROM readings GROUP BY clock_hour"""

EXPECTED_ARTIFACTS_SQL = f"""
WITH {MANIFEST_CTES}, {LISTING_CTES}
SELECT species, acc, file_kind, lineage,
    max(format(template, species, acc, lineage)) FILTER (layout = 'flat') AS flat_path,
    max(format(template, species, acc, lineage)) FILTER (layout = 'tree') AS tree_path
FROM samples, outputs JOIN templates USING (file_kind) GROUP BY ALL"""

ARTIFACT_CATALOG_SQL = f"""
WITH {LISTING_CTES}
SELECT file_path, layout, species, acc, file_kind, lineage, coalesce(size_bytes > 0 AND NOT incomplete, false) AS usable
FROM catalog"""

ARTIFACT_GAPS_SQL = f"""
WITH {MANIFEST_CTES}, {LISTING_CTES}
SELECT species, acc, file_kind, lineage,
    CASE WHEN file_path IS NULL THEN 'absent' WHEN incomplete THEN 'incomplete'
        WHEN size_bytes IS NULL OR size_bytes <= 0 THEN 'empty' END AS problem,
    file_path
FROM (FROM samples, outputs) LEFT JOIN listed USING (species, acc, file_kind, lineage) WHERE problem IS NOT NULL"""

DISK_USAGE_ROLLUP_SQL = f"""
WITH {LISTING_CTES},
scoped AS (
    SELECT 'sample' AS scope, species, acc, file_path, size_bytes FROM path_steps WHERE layout IS NOT NULL
    UNION ALL SELECT 'species', species, '', file_path, size_bytes FROM path_steps WHERE layout IS NOT NULL
    UNION ALL SELECT 'outside', '', '', file_path, size_bytes FROM path_steps WHERE layout IS NULL
    UNION ALL SELECT 'total', '', '', file_path, size_bytes FROM path_steps
    UNION ALL SELECT unnest(['outside', 'total']), '', '', NULL, NULL)
SELECT scope, species, acc, count(file_path) AS files, count(*) FILTER (size_bytes = 0) AS empty_files,
    coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM scoped GROUP BY ALL"""

SOURCE_CLEANUP_SQL = f"""
WITH {MANIFEST_CTES}, {LISTING_CTES}
SELECT s.file_path, species, acc, s.file_kind, coalesce(s.size_bytes, 0) AS freed_bytes
FROM catalog s JOIN samples USING (species, acc) JOIN catalog p USING (layout, species, acc)
WHERE NOT p.incomplete AND p.modified_at >= s.modified_at GROUP BY s.file_path, species, acc, s.file_kind, s.size_bytes
HAVING s.file_kind = 'source_fasta' AND list_has_all(list(p.file_kind), ['fasta', 'id_map'])
    OR s.file_kind = 'source_gff' AND bool_or(p.file_kind = 'gff')"""

LAYOUT_MIGRATION_SQL = f"""
WITH {LISTING_CTES},
moves AS (
    SELECT file_path AS source_path, format(template, species, acc, coalesce(lineage, '')) AS target_path, file_kind,
        size_bytes
    FROM catalog c JOIN templates t USING (file_kind) WHERE c.layout = 'flat' AND t.layout = 'tree' AND NOT incomplete)
SELECT m.*, CASE WHEN file_path IS NULL THEN 'copy' WHEN NOT incomplete AND a.size_bytes = m.size_bytes THEN 'skip'
    ELSE 'replace' END AS action
FROM moves m LEFT JOIN artifacts a ON file_path = target_path"""

CLADE_GENE_COMPLETENESS_SQL = f"""
WITH RECURSIVE {MANIFEST_CTES}, {TAXID_CTES}, {ANCESTRY},
subjects AS (SELECT DISTINCT acc, taxid, subject_id FROM protein_hits JOIN accessions USING (acc) WHERE evalue <= 1e-5),
members AS (
    SELECT DISTINCT acc, ancestor, len(path) AS steps FROM subjects s JOIN ancestry a ON a.taxid::VARCHAR = s.taxid),
sizes AS (SELECT ancestor, count(*) AS n FROM members GROUP BY ALL HAVING n >= 5),
clades AS (
    SELECT acc, arg_min(ancestor, steps) AS clade_taxid, arg_min(n, steps) AS clade_assemblies
    FROM members JOIN sizes USING (ancestor) GROUP BY ALL),
common AS (
    SELECT ancestor AS clade_taxid, subject_id FROM members JOIN sizes USING (ancestor) JOIN subjects USING (acc)
    GROUP BY ancestor, subject_id, n HAVING 2 * count(*) >= n),
scored AS (
    SELECT c.acc, clade_taxid, clade_assemblies, count(common.subject_id) AS conserved, count(s.acc) AS n_found
    FROM clades c LEFT JOIN common USING (clade_taxid)
        LEFT JOIN subjects s ON s.acc = c.acc AND s.subject_id = common.subject_id
    GROUP BY ALL)
SELECT *, conserved - n_found AS n_missing, 100 * n_found / nullif(conserved, 0) AS found_pct
FROM (SELECT DISTINCT acc FROM subjects) LEFT JOIN scored USING (acc)"""
