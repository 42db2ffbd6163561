"""DuckDB reference queries for the assembly and genome file jobs, used in tests to verify Spark output."""

from contigrade.sources.sources_sql import (
    FASTA,
    GFF_CTES,
    MANIFEST_CTES,
    count_chars,
    reverse_complement,
    upper,
)


def rank_contigs_by_length(contigs: str) -> str:
    """Build a query that ranks each accession's contigs by descending length, with cumulative and total lengths."""
    return f"""
    SELECT *, row_number() OVER w AS place, (sum(length_bp) OVER (w ROWS UNBOUNDED PRECEDING))::BIGINT AS running_bp,
        (sum(length_bp) OVER (PARTITION BY acc))::BIGINT AS all_bp
    FROM {contigs} WINDOW w AS (PARTITION BY acc ORDER BY length_bp DESC, record_no)"""


def nx(pct: int | str) -> str:
    return f"max(length_bp) FILTER (running_bp * 100 >= all_bp * {pct})"


def lx(pct: int | str) -> str:
    return f"min(place) FILTER (running_bp * 100 >= all_bp * {pct})"


ASSEMBLY_METRICS_SQL = f"""
WITH {FASTA}, ranked AS ({rank_contigs_by_length("contigs WHERE length_bp >= 500")})
SELECT acc, coalesce(max(all_bp), 0) AS total_length_bp, count(place) AS num_contigs,
    max(length_bp) AS largest_contig_bp,
    {nx(50)} AS n50_bp, {nx(75)} AS n75_bp, {nx(90)} AS n90_bp, {lx(50)} AS l50, {lx(75)} AS l75, {lx(90)} AS l90,
    100 * sum({count_chars("bases", "GC")}) / nullif(sum({count_chars("bases", "ACGT")}), 0) AS gc_pct
FROM (SELECT DISTINCT acc FROM fasta_lines) LEFT JOIN ranked USING (acc) GROUP BY acc"""

LIGHT_ASSEMBLY_STATS_SQL = f"""
WITH {FASTA}, ranked AS ({rank_contigs_by_length("contigs")})
SELECT acc, count(*) AS contigs, max(all_bp) AS total_bp, avg(length_bp) AS mean_bp, max(length_bp) AS largest_bp,
    {", ".join(f"{nx(pct)} AS n{pct}, {lx(pct)} AS l{pct}" for pct in range(50, 101, 10))},
    sum({count_chars("bases", "N")})::BIGINT AS n_count, sum(len(regexp_extract_all(bases, 'N+')))::BIGINT AS gaps
FROM ranked GROUP BY acc"""

NX_CURVE_SQL = f"""
WITH {FASTA}, ranked AS ({rank_contigs_by_length("contigs WHERE length_bp >= 500")})
SELECT acc, x::INT AS pct, {nx("x")} AS nx_bp, {lx("x")} AS lx FROM ranked, range(1, 101) percents(x) GROUP BY acc, x"""

CUMULATIVE_LENGTH_CURVE_SQL = f"""
WITH {MANIFEST_CTES}, {FASTA}, ranked AS ({rank_contigs_by_length("contigs")})
SELECT species, acc, place AS contig_index, replace(species, '_', ' ') AS label, length_bp,
    running_bp / 1e6 AS cumulative_mb
FROM samples JOIN ranked USING (acc)"""

ASSEMBLY_LENGTH_CLASSES_SQL = f"""
WITH {FASTA},
classes AS (SELECT DISTINCT acc, unnest([0, 1000, 5000, 10000, 25000, 50000]) AS min_contig_bp FROM contigs)
SELECT k.acc, min_contig_bp, count(length_bp) AS contigs, coalesce(sum(length_bp), 0)::BIGINT AS total_bp,
    sum(length_bp * length_bp) / sum(length_bp) AS aun_bp,
    100000 * sum({count_chars("bases", "N")}) / sum(length_bp) AS n_per_100_kbp
FROM classes k LEFT JOIN contigs c ON c.acc = k.acc AND length_bp >= min_contig_bp GROUP BY ALL"""

ASSEMBLY_GAPS_SQL = f"""
WITH {FASTA},
stretches AS (
    SELECT acc, record_no, seq_id, length_bp, unnest(found) AS stretch, unnest(range(len(found))) AS place
    FROM (SELECT *, regexp_extract_all(bases, 'N+|[^N]+') AS found FROM contigs)),
placed AS (
    SELECT *, (sum(length(stretch)) OVER (PARTITION BY acc, record_no ORDER BY place))::BIGINT AS gap_end
    FROM stretches)
SELECT acc, record_no, gap_end - length(stretch) + 1 AS gap_start, seq_id, gap_end, length(stretch) AS gap_bp,
    place = 0 OR gap_end = length_bp AS at_edge
FROM placed WHERE starts_with(stretch, 'N')"""

BROKEN_SCAFFOLD_STATS_SQL = f"""
WITH {FASTA},
cut AS (SELECT acc, record_no, length(unnest(regexp_split_to_array(bases, 'N{{10,}}'))) AS length_bp FROM contigs),
whole AS (
    SELECT acc, count(*) AS scaffolds, max(all_bp) AS scaffold_bp, {nx(50)} AS scaffold_n50_bp
    FROM ({rank_contigs_by_length("contigs WHERE length_bp >= 500")}) GROUP BY acc),
broken AS (
    SELECT acc, count(*) AS n, max(all_bp) AS bp, {nx(50)} AS piece_n50_bp
    FROM ({rank_contigs_by_length("cut WHERE length_bp >= 500")}) GROUP BY acc)
SELECT whole.*, coalesce(n, 0) AS pieces, coalesce(bp, 0) AS piece_bp, piece_n50_bp
FROM whole LEFT JOIN broken USING (acc)"""

GC_WINDOW_HISTOGRAM_SQL = f"""
WITH {FASTA},
cut AS (SELECT acc, unnest(regexp_extract_all(bases, '(?s).{{100}}')) AS w FROM contigs WHERE length_bp >= 500)
SELECT acc, (100 * {count_chars("w", "GC")} // {count_chars("w", "ACGT")})::INT AS gc_pct, count(*) AS windows,
    count(*) / sum(count(*)) OVER (PARTITION BY acc) AS share
FROM cut WHERE {count_chars("w", "ACGT")} >= 50 GROUP BY acc, gc_pct"""

DUPLICATE_CONTIGS_SQL = f"""
WITH {FASTA}, stranded AS (SELECT *, least(bases, {reverse_complement("bases")}) AS either FROM contigs
    WHERE length_bp >= 500)
SELECT acc, record_no, length_bp, count(*) OVER g AS copies, count(DISTINCT acc) OVER g AS assemblies,
    min(acc) OVER g AS first_acc, first_value(record_no) OVER (g ORDER BY acc, record_no) AS first_record_no
FROM stranded WINDOW g AS (PARTITION BY either) QUALIFY copies > 1"""

ASSEMBLY_VERSION_CHANGES_SQL = rf"""
WITH {FASTA},
versions AS (
    SELECT acc, regexp_replace(acc, '\.[0-9]+$', '') AS stem, regexp_extract(acc, '[0-9]+$')::BIGINT AS version,
        list(DISTINCT bases) AS sequences, sum(length_bp)::BIGINT AS bp
    FROM contigs WHERE regexp_matches(acc, '\.[0-9]{{1,9}}$') GROUP BY acc),
steps AS (
    SELECT *, lag(acc) OVER w AS previous_acc, lag(sequences) OVER w AS earlier, lag(bp) OVER w AS earlier_bp
    FROM versions WINDOW w AS (PARTITION BY stem ORDER BY version, acc))
SELECT acc, previous_acc, len(list_intersect(sequences, earlier)) AS kept, len(sequences) - kept AS added,
    len(earlier) - kept AS removed, bp - earlier_bp AS length_change_bp
FROM steps WHERE previous_acc IS NOT NULL"""

REDUNDANT_ASSEMBLY_GROUPS_SQL = f"""
WITH RECURSIVE {FASTA},
held AS (
    SELECT acc, least(bases, {reverse_complement("bases")}) AS either FROM contigs
    WHERE length(replace(bases, 'N', '')) >= 500),
links AS MATERIALIZED (SELECT DISTINCT a.acc AS one, b.acc AS another FROM held a JOIN held b USING (either)),
reached(acc, member) AS (
    SELECT DISTINCT acc, acc FROM fasta_lines UNION SELECT acc, another FROM reached JOIN links ON one = member)
SELECT acc, min(member) AS group_acc, count(*) AS group_size FROM reached GROUP BY acc"""

RENAME_FASTA_SQL = f"""
WITH {MANIFEST_CTES}, {FASTA},
classed AS (
    SELECT *, CASE WHEN contains({upper("header")}, 'CHROMOSOME') THEN 'C' ELSE 'SCF' END AS id_class
    FROM records WHERE record_no > 0)
SELECT acc, record_no, seq_id AS old_id, id_class,
    printf('%s_%s%03d', prefix, id_class, row_number() OVER (PARTITION BY acc, id_class ORDER BY record_no)) AS new_id,
    length_bp
FROM classed JOIN last_entries USING (acc)"""

RENAME_GFF3_SQL = rf"""
WITH {MANIFEST_CTES}, {GFF_CTES},
id_map AS (SELECT acc, old_id, arg_min(new_id, record_no) AS new_id FROM ({RENAME_FASTA_SQL}) GROUP BY ALL),
named AS (
    SELECT acc, line_no, t, regexp_extract(t, '^##sequence-region[ \t]+') AS lead_in,
        coalesce(seqid, CASE WHEN lead_in <> '' THEN regexp_split_to_array(t, '[ \t]+')[2] END) AS old_id
    FROM gff LEFT JOIN features USING (acc, line_no) WHERE acc IN (SELECT acc FROM samples))
SELECT acc, line_no, CASE WHEN old_id IS NULL THEN 'other' WHEN new_id IS NULL THEN 'unmapped'
    ELSE 'renamed' END AS outcome,
    coalesce(lead_in || new_id || substr(t, length(lead_in || old_id) + 1), t) AS line_text
FROM named LEFT JOIN id_map USING (acc, old_id)"""

SEQ_ID_AUDIT_SQL = f"""
WITH {FASTA}, {GFF_CTES},
ids AS (
    FROM (SELECT acc, seq_id AS seqid, count(*) AS headers FROM records WHERE record_no > 0 GROUP BY ALL)
    FULL JOIN (SELECT acc, seqid, count(*) AS uses FROM features GROUP BY ALL) USING (acc, seqid))
SELECT acc, count(headers) AS known_ids, count(*) FILTER (headers > 1) AS repeated_ids,
    count(headers) FILTER (uses IS NULL) AS unused_ids, coalesce(sum(uses), 0)::BIGINT AS features,
    coalesce(sum(uses) FILTER (headers IS NULL), 0)::BIGINT AS unmapped_features,
    count(uses) FILTER (headers IS NULL) AS unmapped_ids
FROM (SELECT acc FROM fasta_lines UNION SELECT acc FROM gff_lines) LEFT JOIN ids USING (acc) GROUP BY acc"""
