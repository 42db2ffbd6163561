"""Reference DuckDB SQL for the input formats and manifest jobs, used by the tests to verify Spark results.

The SQL follows the definitions literally, storing whole sequences as strings and using windows over whole files.
This makes it easy to review, but suitable only for small tables.
"""

NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
SCORE_LINE_PATTERN = (
    r"C:([0-9.]+)%\[S:([0-9.]+)%,D:([0-9.]+)%\],F:([0-9.]+)%,M:([0-9.]+)%,n:([0-9]+)"
)
LINEAGES = "'embryophyta_odb10', 'viridiplantae_odb10'"


def trim(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(13) || chr(10))"


def upper(expr: str) -> str:
    return (
        f"translate({expr}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    )


def count_chars(expr: str, chars: str) -> str:
    return f"length(regexp_replace({expr}, '[^{chars}]+', '', 'g'))"


def reverse_complement(bases: str) -> str:
    return f"reverse(translate({bases}, 'ACGT', 'TGCA'))"


def parse_number(expr: str) -> str:
    value = f"try_cast({trim(expr)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({trim(expr)}, '{NUMBER_PATTERN}') AND isfinite({value}) THEN {value} END"


def extract_score(expr: str, score_name: str) -> str:
    digits = f"regexp_extract({expr}, '{SCORE_LINE_PATTERN}', {'csdfmn'.index(score_name) + 1})"
    return (
        f"try_cast({digits} AS BIGINT)" if score_name == "n" else parse_number(digits)
    )


def get_cell(column_name: str) -> str:
    cell = f"cells[list_position(header, {column_name})]"
    return f"CASE WHEN {cell} NOT IN ('', 'NA', 'N/A', 'NaN', 'nan', 'None', 'NULL', 'null') THEN {cell} END"


def build_tsv_ctes(source_table: str, prefix: str) -> str:
    """Build the CTEs ``<prefix>_files`` (with ``header`` and ``readable``) and ``<prefix>_rows`` (with ``cells``)."""
    return rf"""
{prefix}_lines AS (
    SELECT *, [string_split(l, chr(9)) FOR l IN regexp_split_to_array(file_text, '\r\n|\r|\n')
        IF trim(l, ' ') <> ''] AS lines
    FROM {source_table}),
{prefix}_files AS (
    SELECT *, lines[1] AS header,
        coalesce(len(lines) > 0 AND len([l FOR l IN lines IF len(l) > len(lines[1])]) = 0, false) AS readable
    FROM {prefix}_lines),
{prefix}_rows AS (
    SELECT *, unnest(lines[2:]) AS cells, unnest(range(1, len(lines))) AS row_no FROM {prefix}_files WHERE readable)"""


MANIFEST_CTES = f"""
manifest_rows AS (
    SELECT line_no, line_text, string_split({trim("line_text")}, chr(9)) AS f FROM manifest_lines
    WHERE {trim("line_text")} <> '' AND NOT starts_with({trim("line_text")}, '#')),
entries AS (
    SELECT line_no, line_text, f[1] AS species, f[2] AS acc,
        CASE WHEN {upper(trim("f[3]"))} NOT IN ('', 'NA') THEN {trim("f[3]")} END AS stated_taxid,
        CASE WHEN {upper(trim("f[4]"))} <> 'NA' THEN f[4] ELSE 'Sp' END AS prefix
    FROM manifest_rows WHERE len(f) >= 2),
samples AS (SELECT DISTINCT species, acc FROM entries),
last_entries AS (FROM entries QUALIFY line_no = max(line_no) OVER (PARTITION BY acc))"""

TAXID_CTES = r"""
documents AS (SELECT species, try_cast(file_text AS JSON) AS document FROM taxonomy_files WHERE file_text <> ''),
filed AS (
    SELECT species, coalesce(json_type(document) = 'OBJECT', false) AS is_object,
        CASE WHEN json_type(document, '$.taxid') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
            THEN nullif(json_extract_string(document, '$.taxid'), '') END AS filed_taxid
    FROM documents),
accessions AS (
    SELECT acc, coalesce(stated_taxid, filed_taxid, '') AS taxid,
        CASE WHEN stated_taxid IS NOT NULL THEN 'manifest' WHEN filed_taxid IS NOT NULL THEN 'taxonomy' ELSE 'none' END
            AS taxid_source,
        prefix
    FROM last_entries LEFT JOIN filed USING (species))"""

FASTA = rf"""
fasta AS (
    SELECT acc, line_no, {trim("line_text")} AS t, starts_with(t, '>') AS is_header,
        count(*) FILTER (starts_with({trim("line_text")}, '>')) OVER (PARTITION BY acc ORDER BY line_no) AS record_no
    FROM fasta_lines),
record_texts AS (
    SELECT acc, record_no, max(t) FILTER (is_header) AS header,
        coalesce(string_agg(t, '' ORDER BY line_no) FILTER (NOT is_header), '') AS written
    FROM fasta GROUP BY acc, record_no),
records AS (
    SELECT *, regexp_extract(header, '^>([^ \t]*)', 1) AS seq_id, {upper("written")} AS bases,
        length(written) AS length_bp
    FROM record_texts),
contigs AS (FROM records WHERE length_bp > 0),
named_contigs AS (
    SELECT acc, seq_id AS seqid, bases, length_bp FROM contigs
    QUALIFY record_no = min(record_no) OVER (PARTITION BY acc, seq_id))"""

GFF_CTES = f"""
gff AS (SELECT acc, line_no, {trim("line_text")} AS t, string_split(t, chr(9)) AS f FROM gff_lines),
feature_fields AS (
    SELECT acc, line_no, f[1] AS seqid, f[2] AS source, f[3] AS type, try_cast(f[4] AS BIGINT) AS lo,
        try_cast(f[5] AS BIGINT) AS hi, f[6] AS score, f[7] AS strand, f[8] AS phase,
        [{trim("p")} FOR p IN string_split(f[9], ';') IF contains(p, '=')] AS pairs
    FROM gff
    WHERE NOT starts_with(t, '#') AND len(f) = 9
        AND regexp_full_match(f[4], '[0-9]{{1,12}}') AND regexp_full_match(f[5], '[0-9]{{1,12}}')),
features AS (
    SELECT *, hi - lo + 1 AS bp,
        nullif([p[4:] FOR p IN pairs IF starts_with(p, 'ID=')][-1], '') AS id,
        nullif([p[8:] FOR p IN pairs IF starts_with(p, 'Parent=')][-1], '') AS parent_ids
    FROM feature_fields WHERE lo BETWEEN 1 AND hi),
children AS (
    FROM (SELECT *, unnest(list_distinct(string_split(parent_ids, ','))) AS parent FROM features) WHERE parent <> ''),
firsts AS (FROM features WHERE id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY acc, type, id)),
genes AS (FROM firsts WHERE type = 'gene'),
transcripts AS (SELECT *, id AS transcript_id FROM firsts WHERE type = 'mRNA'),
pieces AS (
    SELECT c.acc, t.transcript_id, c.type, c.lo, c.hi, c.bp, c.phase, t.seqid, t.strand
    FROM children c JOIN transcripts t ON t.acc = c.acc AND t.id = c.parent
    QUALIFY c.line_no = min(c.line_no) OVER (PARTITION BY c.acc, t.id, c.type, c.lo, c.hi))"""

RESULTS_CTES = r"""
current_results AS (
    SELECT file_id, species, acc, kind, CASE WHEN kind = 'completeness' THEN lineage END AS lineage,
        nullif(file_text, '') AS file_text
    FROM qc_files
    QUALIFY row_number() OVER (
        PARTITION BY species, acc, kind, CASE WHEN kind = 'completeness' THEN qc_files.lineage END
        ORDER BY written_at DESC, file_id DESC) = 1),
metrics_files AS (
    SELECT species, acc, file_id, file_text FROM current_results WHERE kind = 'metrics' AND file_text <> ''),
summaries AS (FROM current_results WHERE kind = 'completeness'),
metric_lines AS (
    SELECT species, acc, file_id, string_split(unnest(lines), chr(9)) AS f, unnest(range(len(lines))) AS place
    FROM (SELECT *, regexp_split_to_array(file_text, '\r\n|\r|\n') AS lines FROM metrics_files)),
metrics AS (
    SELECT species, acc, file_id, f[1] AS metric_name, arg_max(f[2], place) AS value_text
    FROM metric_lines WHERE len(f) >= 2 AND f[1] <> 'Assembly' GROUP BY ALL)"""

LISTING_CTES = rf"""
folders(layout, sample_folder, g, f, q, r) AS (VALUES
    ('flat', 'run/results/{{0}}/{{1}}/', 'genome', 'genome', 'AssemblyQC', 'AnnotationQC/gaqet'),
    ('tree', 'BySpecies/{{0}}/01_Genomes/{{1}}/', '00_SourceFiles',
        '03_Annotations/01_Gene_model_annotations/00_NCBI_RefSeq',
        '01_Assembly_QC', '03_Annotations/01_Gene_model_annotations/00_NCBI_RefSeq')),
templates AS (
    SELECT layout, file_kind, sample_folder || rest AS template
    FROM folders, (VALUES
        ('source_fasta', g || '/{{1}}.fna'), ('source_gff', g || '/{{1}}.gff3'),
        ('fasta', g || '/{{0}}_{{1}}_asb.fasta'), ('fasta_gz', g || '/{{0}}_{{1}}_asb.fasta.gz'),
        ('gff', f || '/{{0}}_{{1}}_asb.gff3'), ('gff_gz', f || '/{{0}}_{{1}}_asb.gff3.gz'),
        ('id_map', g || '/{{0}}_{{1}}_asb.equiv_seqID.txt'), ('metrics', q || '/quast/report.tsv'),
        ('stats', q || '/assembly_stats/stats.txt'), ('annotation', r || '/{{0}}_{{1}}_GAQET.stats.tsv'),
        ('completeness', q || '/busco/{{2}}/{{1}}/short_summary.specific.{{2}}.{{1}}.txt')) kinds(file_kind, rest)),
path_steps AS (
    SELECT *, string_split(file_path, '/') AS p,
        CASE WHEN regexp_matches(file_path, '^run/results/[^/]+/[^/]+/') THEN 'flat'
            WHEN regexp_matches(file_path, '^BySpecies/[^/]+/01_Genomes/[^/]+/') THEN 'tree' END AS layout,
        CASE layout WHEN 'flat' THEN p[3] WHEN 'tree' THEN p[2] END AS species,
        CASE WHEN layout IS NOT NULL THEN p[4] END AS acc
    FROM artifacts),
catalog AS (
    SELECT s.* EXCLUDE (p), coalesce(t.file_kind, 'other') AS file_kind,
        CASE WHEN t.file_kind = 'completeness' THEN p[-3] END AS lineage
    FROM path_steps s LEFT JOIN templates t
        ON t.layout = s.layout AND p[-3] <> '' AND file_path = format(template, species, acc, p[-3])),
listed AS (
    SELECT * REPLACE (coalesce(lineage, '') AS lineage) FROM catalog WHERE file_kind <> 'other'
    QUALIFY row_number() OVER (PARTITION BY species, acc, file_kind, lineage ORDER BY modified_at DESC,
        layout DESC) = 1),
outputs AS (
    SELECT unnest(['fasta', 'id_map', 'gff', 'metrics', 'stats', 'annotation', 'fasta_gz', 'gff_gz']) AS file_kind,
        '' AS lineage
    UNION ALL SELECT 'completeness', unnest([{LINEAGES}]))"""

MANIFEST_RESOLVE_SQL = f"""
WITH {MANIFEST_CTES}, {TAXID_CTES}
SELECT line_no, species, acc, taxid, taxid_source, accessions.prefix FROM entries JOIN accessions USING (acc)"""

MANIFEST_VALIDATION_SQL = f"""
WITH {MANIFEST_CTES}
SELECT line_no, 'too_few_fields' AS problem, line_text FROM manifest_rows WHERE len(f) = 1
UNION ALL SELECT line_no, 'bad_species', line_text FROM entries WHERE contains(species, ' ')
UNION ALL SELECT line_no, 'bad_accession', line_text FROM entries WHERE acc[:4] NOT IN ('GCA_', 'GCF_')
UNION ALL SELECT line_no, 'bad_taxid', line_text FROM entries WHERE NOT regexp_full_match(stated_taxid, '[0-9]+')
UNION ALL SELECT line_no, 'repeated_entry', line_text FROM entries e
    WHERE EXISTS (FROM entries o WHERE o.line_no < e.line_no AND o.acc = e.acc AND o.species = e.species)
UNION ALL SELECT line_no, 'species_conflict', line_text FROM entries e
    WHERE EXISTS (FROM entries o WHERE o.line_no < e.line_no AND o.acc = e.acc AND o.species <> e.species)"""

TAXONOMY_SCAN_SQL = f"""
WITH {MANIFEST_CTES}, {TAXID_CTES}
SELECT species, count(*) AS samples,
    CASE WHEN is_object IS NULL THEN 'no_file' WHEN NOT is_object THEN 'unreadable'
        WHEN filed_taxid IS NULL THEN 'no_taxid' ELSE 'ok' END AS status,
    filed_taxid AS taxid
FROM samples LEFT JOIN filed USING (species) GROUP BY species, is_object, filed_taxid"""

SOURCE_STAGING_SQL = f"""
WITH {MANIFEST_CTES},
chosen AS (
    SELECT species, acc, min(file_path) FILTER (ends_with(file_path, '.fna')) AS fasta_path,
        CASE WHEN fasta_path IS NOT NULL THEN min(file_path) FILTER (ends_with(file_path, '.gff')) END AS gff_path
    FROM samples LEFT JOIN artifacts ON starts_with(file_path, 'downloads/' || acc || '/') GROUP BY species, acc)
SELECT species, acc, CASE WHEN fasta_path IS NULL THEN 'no_fasta' WHEN gff_path IS NULL THEN 'no_gff'
    ELSE 'ok' END AS status,
    fasta_path, gff_path, coalesce(f.size_bytes, 0) AS fasta_bytes, coalesce(g.size_bytes, 0) AS gff_bytes
FROM chosen LEFT JOIN artifacts f ON f.file_path = fasta_path LEFT JOIN artifacts g ON g.file_path = gff_path"""
