"""Reference DuckDB SQL for the annotation, protein and marker jobs, used by the tests to verify the Spark results."""

from contigrade.sources.sources_sql import (
    FASTA,
    GFF_CTES,
    LINEAGES,
    MANIFEST_CTES,
    count_chars,
    reverse_complement,
)

# An intron spans from an exon's end to the next exon's start, unless an overlapping or adjacent exon extends that end.
INTRONS = """
exons AS (FROM pieces WHERE type = 'exon'),
introns AS (
    SELECT a.acc, a.transcript_id, a.seqid, a.strand, a.hi + 1 AS lo, min(b.lo) - 1 AS hi
    FROM exons a JOIN exons b ON a.acc = b.acc AND a.transcript_id = b.transcript_id AND b.hi > a.hi
    GROUP BY a.acc, a.transcript_id, a.seqid, a.strand, a.hi HAVING min(b.lo) > a.hi + 1)"""

MODELS = """
models AS (
    SELECT t.acc, t.transcript_id, t.line_no, t.bp,
        count(*) FILTER (p.type = 'exon') AS exons, count(*) FILTER (p.type = 'CDS') AS cds_pieces,
        coalesce(sum(p.bp) FILTER (p.type = 'exon'), 0)::BIGINT AS exon_bp,
        coalesce(sum(p.bp) FILTER (p.type = 'CDS'), 0)::BIGINT AS cds_bp,
        bool_or(p.type = 'five_prime_UTR') AS has_utr5, bool_or(p.type = 'three_prime_UTR') AS has_utr3
    FROM transcripts t LEFT JOIN pieces p USING (acc, transcript_id) GROUP BY ALL),
isoforms AS (SELECT m.*, c.parent AS id FROM models m JOIN children c USING (acc, line_no))"""

CODING = f"""
spliced AS (
    SELECT acc, transcript_id, strand,
        CASE WHEN max(hi) <= max(length_bp) THEN string_agg(bases[lo:least(hi, length_bp)], '' ORDER BY lo,
            hi) END AS joined,
        CASE WHEN strand = '-' THEN last(phase ORDER BY lo, hi) ELSE first(phase ORDER BY lo, hi) END AS first_phase
    FROM pieces LEFT JOIN named_contigs USING (acc, seqid) WHERE type = 'CDS' GROUP BY acc, transcript_id, strand),
coding AS (
    SELECT acc, transcript_id,
        substr(CASE WHEN strand = '-' THEN {reverse_complement("joined")} ELSE joined END,
            CASE first_phase WHEN '1' THEN 2 WHEN '2' THEN 3 ELSE 1 END) AS sequence,
        regexp_extract_all(sequence, '(?s)...') AS codons
    FROM spliced)"""

MARKER_STATES = """
accepted AS (
    SELECT *, coalesce(aligned_length >= length_cutoff, false) AS complete
    FROM marker_hits JOIN markers USING (marker_id) WHERE score >= score_cutoff AND NOT isnan(score)),
states AS (
    SELECT acc, marker_id, count(DISTINCT (seq_id, hit_start, hit_end)) FILTER (complete) AS places FROM accepted
    GROUP BY ALL)"""

# Regex matching the codons of each amino acid in the standard genetic code.
CODON_PATTERNS = {
    "A": "GC[ACGT]",
    "C": "TG[CT]",
    "D": "GA[CT]",
    "E": "GA[AG]",
    "F": "TT[CT]",
    "G": "GG[ACGT]",
    "H": "CA[CT]",
    "I": "AT[ACT]",
    "K": "AA[AG]",
    "L": "CT[ACGT]|TT[AG]",
    "M": "ATG",
    "N": "AA[CT]",
    "P": "CC[ACGT]",
    "Q": "CA[AG]",
    "R": "CG[ACGT]|AG[AG]",
    "S": "TC[ACGT]|AG[CT]",
    "T": "AC[ACGT]",
    "V": "GT[ACGT]",
    "W": "TGG",
    "Y": "TA[CT]",
    "*": "TA[AG]|TGA",
}
CODON_TO_RESIDUE_CASES = " ".join(
    f"WHEN regexp_full_match(c, '{codons}') THEN '{residue}'"
    for residue, codons in CODON_PATTERNS.items()
)

FEATURE_COUNTS_SQL = f"""
WITH {GFF_CTES}
SELECT acc, type AS feature_type, count(*) AS features, count(DISTINCT seqid) AS sequences, sum(bp)::BIGINT AS total_bp,
    max(bp) AS longest_bp
FROM features GROUP BY acc, type"""

GENE_MODEL_STATS_SQL = f"""
WITH {GFF_CTES}, {MODELS},
gene_models AS (
    SELECT acc, id, g.bp, count(transcript_id) AS isoforms, bool_and(exons = 1) AS single_exon
    FROM genes g LEFT JOIN isoforms USING (acc, id) GROUP BY ALL),
of_genes AS (
    SELECT acc, count(id) AS genes, count(*) FILTER (isoforms = 0) AS genes_without_transcript,
        count(*) FILTER (single_exon) AS single_exon_genes, avg(bp) AS mean_gene_bp, median(bp) AS median_gene_bp,
        max(bp) AS max_gene_bp
    FROM (SELECT DISTINCT acc FROM features) LEFT JOIN gene_models USING (acc) GROUP BY acc)
SELECT acc, genes, count(transcript_id) AS transcripts, coalesce(sum(exons), 0)::BIGINT AS exons,
    coalesce(sum(cds_pieces), 0)::BIGINT AS cds_pieces, genes_without_transcript, single_exon_genes,
    count(*) FILTER (has_utr5) AS transcripts_with_utr5, count(*) FILTER (has_utr3) AS transcripts_with_utr3,
    mean_gene_bp, median_gene_bp, max_gene_bp, avg(bp) AS mean_transcript_bp,
    sum(exon_bp) / nullif(sum(exons), 0) AS mean_exon_bp
FROM of_genes LEFT JOIN models USING (acc) GROUP BY ALL"""

TRANSCRIPT_STRUCTURE_SQL = f"""
WITH {GFF_CTES}, {INTRONS},
positions AS (SELECT DISTINCT * FROM (SELECT acc, transcript_id, type, unnest(range(lo, hi + 1)) AS pos FROM pieces)),
cds AS (
    SELECT acc, transcript_id, count(*) AS n, min(pos) AS lo, max(pos) AS hi FROM positions WHERE type = 'CDS'
    GROUP BY ALL),
exonic AS (
    SELECT acc, transcript_id, count(*) AS n, count(*) FILTER (pos < lo) AS ahead, count(*) FILTER (pos > hi) AS behind
    FROM positions LEFT JOIN cds USING (acc, transcript_id) WHERE type = 'exon' GROUP BY ALL),
intronic AS (SELECT acc, transcript_id, count(*) AS n, sum(hi - lo + 1)::BIGINT AS bp FROM introns GROUP BY ALL)
SELECT acc, transcript_id, strand,
    (SELECT count(*) FROM exons x WHERE x.acc = t.acc AND x.transcript_id = t.id) AS exons,
    coalesce(exonic.n, 0) AS exon_bp, coalesce(intronic.n, 0) AS introns, coalesce(intronic.bp, 0) AS intron_bp,
    coalesce(cds.n, 0) AS cds_bp,
    CASE WHEN cds.n > 0 THEN CASE strand WHEN '+' THEN coalesce(ahead, 0)
        WHEN '-' THEN coalesce(behind, 0) END END AS utr5_bp,
    CASE WHEN cds.n > 0 THEN CASE strand WHEN '-' THEN coalesce(ahead, 0)
        WHEN '+' THEN coalesce(behind, 0) END END AS utr3_bp
FROM transcripts t LEFT JOIN exonic USING (acc, transcript_id) LEFT JOIN intronic USING (acc, transcript_id)
    LEFT JOIN cds USING (acc, transcript_id)"""

LONGEST_ISOFORMS_SQL = f"""
WITH {GFF_CTES}, {MODELS}
SELECT acc, id AS gene_id, count(*) OVER (PARTITION BY acc, id) AS isoforms, transcript_id, cds_bp, exon_bp
FROM genes JOIN isoforms USING (acc, id)
QUALIFY row_number() OVER (PARTITION BY acc, id ORDER BY cds_bp DESC, exon_bp DESC, transcript_id) = 1"""

ANNOTATION_VALIDATION_SQL = f"""
WITH {FASTA}, {GFF_CTES},
holders AS (FROM features WHERE id IS NOT NULL QUALIFY line_no = min(line_no) OVER (PARTITION BY acc, id))
SELECT acc, line_no, 'malformed' AS problem FROM gff ANTI JOIN features USING (acc, line_no)
    WHERE t <> '' AND NOT starts_with(t, '#')
UNION SELECT acc, line_no, 'unknown_seqid' FROM features ANTI JOIN named_contigs USING (acc, seqid)
UNION SELECT acc, line_no, 'past_end' FROM features JOIN named_contigs USING (acc, seqid) WHERE hi > length_bp
UNION SELECT c.acc, c.line_no, 'missing_parent' FROM children c ANTI JOIN holders h ON h.acc = c.acc AND h.id = c.parent
UNION SELECT c.acc, c.line_no, 'outside_parent' FROM children c JOIN holders h ON h.acc = c.acc AND h.id = c.parent
    WHERE h.seqid <> c.seqid OR h.lo > c.lo OR h.hi < c.hi
UNION SELECT acc, line_no, 'repeated_id' FROM features ANTI JOIN firsts USING (acc, line_no)
    WHERE type IN ('gene', 'mRNA') AND id IS NOT NULL
UNION SELECT acc, line_no, 'bad_cds' FROM features
    WHERE type = 'CDS' AND (strand NOT IN ('+', '-') OR phase NOT IN ('0', '1', '2'))"""

OVERLAPPING_GENES_SQL = f"""
WITH {GFF_CTES}
SELECT acc, a.id AS gene_a, b.id AS gene_b, seqid, least(a.hi, b.hi) - greatest(a.lo, b.lo) + 1 AS overlap_bp,
    a.strand = b.strand AND a.strand IN ('+', '-') AS same_strand, overlap_bp = least(a.bp, b.bp) AS nested
FROM genes a JOIN genes b USING (acc, seqid) WHERE a.id < b.id AND a.lo <= b.hi AND b.lo <= a.hi"""

FEATURE_COVERAGE_SQL = f"""
WITH {FASTA}, {GFF_CTES},
positions AS (
    SELECT DISTINCT * FROM (
        SELECT acc, seqid, type, unnest(range(lo, least(hi, length_bp) + 1)) AS pos
        FROM features JOIN named_contigs USING (acc, seqid) WHERE type IN ('gene', 'exon', 'CDS'))),
covered AS (
    SELECT acc, total_bp, count(*) FILTER (type = 'gene') AS gene_bp, count(*) FILTER (type = 'exon') AS exon_bp,
        count(*) FILTER (type = 'CDS') AS cds_bp
    FROM (SELECT acc, sum(length_bp)::BIGINT AS total_bp FROM contigs GROUP BY acc) LEFT JOIN positions USING (acc)
    GROUP BY ALL)
SELECT *, 100 * gene_bp / total_bp AS gene_pct,
    (SELECT count(*) FROM genes WHERE acc = c.acc) * 1e6 / total_bp AS genes_per_mb
FROM covered c"""

FEATURE_ROOTS_SQL = f"""
WITH RECURSIVE {GFF_CTES},
nodes AS MATERIALIZED (SELECT DISTINCT acc, id FROM features WHERE id IS NOT NULL),
links AS MATERIALIZED (SELECT DISTINCT acc, id, parent FROM children WHERE id IS NOT NULL),
descents(acc, id, path) AS (
    SELECT acc, id, [id] FROM nodes ANTI JOIN links USING (acc, id)
    UNION ALL
    SELECT l.acc, l.id, list_append(path, l.id) FROM descents d JOIN links l ON l.acc = d.acc AND l.parent = d.id
    WHERE NOT list_contains(path, l.id))
SELECT acc, id AS feature_id, coalesce(path[1], '') AS root_id, (min(len(path)) - 1)::INT AS depth
FROM nodes LEFT JOIN descents USING (acc, id) GROUP BY ALL"""

PROTEIN_EXTRACTION_SQL = rf"""
WITH {FASTA}, {GFF_CTES}, {CODING}
SELECT acc, transcript_id, length(sequence) AS coding_bp,
    coalesce(regexp_replace(array_to_string([CASE {CODON_TO_RESIDUE_CASES} ELSE 'X' END FOR c IN codons], ''), '\*$', ''),
        '') AS protein
FROM coding WHERE sequence IS NOT NULL"""

CODING_MODEL_COMPLETENESS_SQL = f"""
WITH {FASTA}, {GFF_CTES}, {CODING},
judged AS (
    SELECT acc, sequence IS NOT NULL AS resolved, coalesce(codons[1] = 'ATG', false) AS starts,
        coalesce(codons[-1] IN ('TAA', 'TAG', 'TGA'), false) AS stops,
        list_has_any(array_pop_back(codons), ['TAA', 'TAG', 'TGA']) AS stops_early
    FROM coding)
SELECT acc, count(*) AS models, count(*) FILTER (NOT resolved) AS unresolved,
    count(*) FILTER (starts AND stops) AS complete,
    count(*) FILTER (stops AND NOT starts) AS no_start, count(*) FILTER (starts AND NOT stops) AS no_stop,
    count(*) FILTER (resolved AND NOT starts AND NOT stops) AS neither, count(*) FILTER (stops_early) AS inner_stop,
    100 * complete / count(*) AS complete_pct
FROM judged GROUP BY acc"""

SPLICE_SITE_COUNTS_SQL = f"""
WITH {FASTA}, {GFF_CTES}, {INTRONS},
kept AS (
    SELECT acc, CASE strand WHEN '+' THEN bases[lo:hi] ELSE {reverse_complement("bases[lo:hi]")} END AS intron,
        left(intron, 2) || '-' || right(intron, 2) AS ends
    FROM (SELECT DISTINCT acc, seqid, strand, lo, hi FROM introns) JOIN named_contigs USING (acc, seqid)
    WHERE strand IN ('+', '-') AND hi - lo >= 3 AND hi <= length_bp)
SELECT acc, CASE WHEN ends IN ('GT-AG', 'GC-AG', 'AT-AC') THEN ends ELSE 'other' END AS motif, count(*) AS introns,
    avg(length(intron)) AS mean_intron_bp, 100 * count(*) / sum(count(*)) OVER (PARTITION BY acc) AS share_pct
FROM kept GROUP BY acc, motif"""

ANNOTATION_QC_SQL = f"""
WITH {MANIFEST_CTES}, {GFF_CTES},
evidence AS (
    SELECT acc, transcript_id, bool_or(coding_score >= 0.5 AND NOT isnan(coding_score)) AS coding,
        bool_or(transposon) AS mobile, bool_or(db_tag = 'TREMBL' AND evalue <= 1e-5) AS trembl,
        bool_or(db_tag = 'SWISSPROT' AND evalue <= 1e-5) AS swissprot
    FROM transcripts LEFT JOIN transcript_calls USING (acc, transcript_id)
        LEFT JOIN protein_hits USING (acc, transcript_id)
    GROUP BY ALL),
of_genes AS (SELECT acc, count(*) AS n, avg(bp) AS mean_gene_bp FROM genes GROUP BY acc)
SELECT species, acc, coalesce(n, 0) AS genes, count(transcript_id) AS transcripts, mean_gene_bp,
    100 * count(*) FILTER (coding) / nullif(count(transcript_id), 0) AS coding_pct,
    100 * count(*) FILTER (mobile) / nullif(count(transcript_id), 0) AS transposon_pct,
    100 * count(*) FILTER (trembl) / nullif(count(transcript_id), 0) AS trembl_pct,
    100 * count(*) FILTER (swissprot) / nullif(count(transcript_id), 0) AS swissprot_pct
FROM samples LEFT JOIN of_genes USING (acc) LEFT JOIN evidence USING (acc)
WHERE acc IN (SELECT acc FROM fasta_lines) AND acc IN (SELECT acc FROM gff_lines)
GROUP BY species, acc, n, mean_gene_bp"""

PROTEIN_HIT_SHARE_SQL = f"""
WITH {GFF_CTES},
searches AS (
    FROM (SELECT DISTINCT acc, transcript_id FROM pieces WHERE type = 'CDS'),
        (SELECT DISTINCT db_tag FROM protein_hits))
SELECT acc, db_tag, count(DISTINCT transcript_id) AS proteins,
    count(DISTINCT transcript_id) FILTER (evalue <= 1e-5) AS proteins_with_hit,
    100 * proteins_with_hit / proteins AS hit_pct
FROM searches LEFT JOIN protein_hits USING (acc, transcript_id, db_tag) GROUP BY acc, db_tag"""

TRANSPOSON_EVIDENCE_CLASSES_SQL = f"""
WITH {GFF_CTES},
judged AS (
    SELECT acc, CASE bool_or(transposon) WHEN true THEN 'flagged' WHEN false THEN 'clear'
        ELSE 'unscreened' END AS transposon_state,
        CASE max(coding_score) FILTER (NOT isnan(coding_score)) >= 0.5
            WHEN true THEN 'coding' WHEN false THEN 'doubtful' ELSE 'unscored' END AS coding_state
    FROM transcripts LEFT JOIN transcript_calls USING (acc, transcript_id) GROUP BY acc, transcript_id)
SELECT *, count(*) AS transcripts, 100 * count(*) / sum(count(*)) OVER (PARTITION BY acc) AS share_pct
FROM judged GROUP BY acc, transposon_state, coding_state"""

BEST_PROTEIN_HITS_SQL = """
WITH hits AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(bitscore) THEN bitscore END AS bitscore,
        CASE WHEN NOT isnan(identity_pct) THEN identity_pct END AS identity_pct)
    FROM protein_hits WHERE evalue <= 1e-5)
SELECT acc, transcript_id, db_tag, subject_id, bitscore, evalue, identity_pct,
    count(DISTINCT subject_id) OVER g AS subjects
FROM hits WINDOW g AS (PARTITION BY acc, transcript_id, db_tag)
QUALIFY row_number() OVER (g ORDER BY bitscore DESC NULLS LAST, evalue, subject_id, identity_pct DESC NULLS LAST) = 1"""

PROTEIN_FAMILIES_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT acc, transcript_id, subject_id FROM protein_hits
    WHERE evalue <= 1e-5 AND identity_pct >= 50 AND NOT isnan(identity_pct)),
neighbours AS MATERIALIZED (
    SELECT DISTINCT a.subject_id AS one, b.subject_id AS another FROM links a JOIN links b USING (acc, transcript_id)),
reached(subject_id, member) AS (
    SELECT DISTINCT subject_id, subject_id FROM links
    UNION SELECT subject_id, another FROM reached JOIN neighbours ON one = member),
members AS (SELECT acc, transcript_id, min(member) AS family_id FROM links JOIN reached USING (subject_id) GROUP BY ALL)
SELECT *, count(*) OVER f AS family_proteins, count(DISTINCT acc) OVER f AS family_assemblies
FROM members WINDOW f AS (PARTITION BY family_id)"""

COMPLETENESS_SCORES_SQL = f"""
WITH {MANIFEST_CTES}, {MARKER_STATES}
SELECT species, acc, lineage, count(*) AS n, count(*) FILTER (places = 1) AS n_single,
    count(*) FILTER (places > 1) AS n_duplicated, count(*) FILTER (places = 0) AS n_fragmented,
    count(*) FILTER (places IS NULL) AS n_missing, 100 * (n_single + n_duplicated) / n AS c_pct,
    100 * n_single / n AS s_pct,
    100 * n_duplicated / n AS d_pct, 100 * n_fragmented / n AS f_pct, 100 * n_missing / n AS m_pct
FROM (FROM samples, markers) LEFT JOIN states USING (acc, marker_id)
WHERE lineage IN ({LINEAGES}) AND acc IN (SELECT acc FROM fasta_lines) GROUP BY species, acc, lineage"""

ANNOTATION_COMPLETENESS_SQL = f"""
WITH {GFF_CTES}, {MARKER_STATES},
annotated AS (
    SELECT h.acc, marker_id, count(DISTINCT (seq_id, hit_start, hit_end)) FILTER (complete) AS places
    FROM accepted h JOIN genes g ON g.acc = h.acc AND g.seqid = h.seq_id
    WHERE g.lo <= greatest(hit_start, hit_end) AND g.hi >= least(hit_start, hit_end) GROUP BY ALL)
SELECT acc, lineage, count(*) AS n, count(*) FILTER (places = 1) AS n_single,
    count(*) FILTER (places > 1) AS n_duplicated, count(*) FILTER (places = 0) AS n_fragmented,
    count(*) FILTER (places IS NULL) AS n_missing, 100 * (n_single + n_duplicated) / n AS c_pct,
    100 * n_single / n AS s_pct, 100 * n_duplicated / n AS d_pct, 100 * n_fragmented / n AS f_pct,
    100 * n_missing / n AS m_pct
FROM (FROM (SELECT DISTINCT acc FROM gff_lines), markers) LEFT JOIN annotated USING (acc, marker_id)
WHERE lineage IN ({LINEAGES}) GROUP BY acc, lineage"""

MARKER_RECOVERY_SQL = f"""
WITH {MARKER_STATES}, searches AS (SELECT DISTINCT acc, lineage FROM marker_hits JOIN markers USING (marker_id))
SELECT marker_id, lineage, count(acc) AS searched, count(*) FILTER (places = 1) AS n_single,
    count(*) FILTER (places > 1) AS n_duplicated, count(*) FILTER (places = 0) AS n_fragmented,
    count(acc) FILTER (places IS NULL) AS n_missing,
    100 * (n_single + n_duplicated) / nullif(searched, 0) AS complete_pct
FROM markers LEFT JOIN searches USING (lineage) LEFT JOIN states USING (acc, marker_id) GROUP BY marker_id, lineage"""

MARKERS_MISSED_BY_ANNOTATION_SQL = f"""
WITH {GFF_CTES}, {MARKER_STATES}
SELECT h.acc, lineage, count(DISTINCT marker_id) AS complete_markers,
    count(DISTINCT marker_id) FILTER (g.id IS NOT NULL) AS annotated_markers,
    complete_markers - annotated_markers AS missed_markers, 100 * missed_markers / complete_markers AS missed_pct
FROM accepted h LEFT JOIN genes g
    ON g.acc = h.acc AND g.seqid = h.seq_id AND g.lo <= greatest(hit_start, hit_end)
        AND g.hi >= least(hit_start, hit_end)
WHERE complete AND h.acc IN (SELECT acc FROM gff_lines) GROUP BY h.acc, lineage"""

SINGLE_COPY_MARKER_EXPORT_SQL = f"""
WITH {MANIFEST_CTES}, {FASTA}, {MARKER_STATES},
stretches AS (
    SELECT marker_id, acc, lineage, seq_id, least(hit_start, hit_end) AS start_pos,
        greatest(hit_start, hit_end) AS end_pos, CASE WHEN bool_or(strand = '-') THEN '-' ELSE '+' END AS strand
    FROM accepted JOIN states USING (acc, marker_id)
    WHERE complete AND places = 1 AND lineage IN ({LINEAGES}) AND acc IN (SELECT acc FROM samples) GROUP BY ALL)
SELECT s.*, CASE strand WHEN '-' THEN {reverse_complement("c.bases[start_pos:end_pos]")} ELSE c.bases[start_pos:end_pos] END
    AS bases, count(*) OVER (PARTITION BY marker_id) AS assemblies
FROM stretches s JOIN named_contigs c ON c.acc = s.acc AND c.seqid = s.seq_id
WHERE start_pos >= 1 AND end_pos <= length_bp"""

GENE_FLANKS_SQL = f"""
WITH {FASTA}, {GFF_CTES},
stranded AS (SELECT acc, id, seqid, lo, hi, CASE strand WHEN '-' THEN '-' ELSE '+' END AS strand FROM genes),
flanks AS (
    SELECT acc, id, seqid, strand, strand = '+' AS is_upstream, lo - 300 AS first_pos, lo - 1 AS last_pos FROM stranded
    UNION ALL SELECT acc, id, seqid, strand, strand = '-', hi + 1, hi + 300 FROM stranded),
cuts AS (
    SELECT *, CASE WHEN last_pos >= 1 AND first_pos <= length_bp
        THEN bases[greatest(first_pos, 1):least(last_pos, length_bp)] END AS cut
    FROM flanks LEFT JOIN named_contigs USING (acc, seqid))
SELECT acc, id AS gene_id, CASE WHEN is_upstream THEN 'upstream' ELSE 'downstream' END AS side,
    CASE WHEN bases IS NULL THEN 'unplaced' WHEN coalesce(length(cut), 0) < 300 THEN 'contig_end'
        WHEN contains(cut, 'N') THEN 'gap' ELSE 'whole' END AS state,
    seqid AS seq_id, CASE WHEN cut IS NOT NULL THEN greatest(first_pos, 1) END AS start_pos,
    start_pos + length(cut) - 1 AS end_pos, strand, coalesce(length(cut), 0) AS length_bp,
    coalesce({count_chars("cut", "GC")}, 0) AS gc_bases, coalesce({count_chars("cut", "N")}, 0) AS n_bases
FROM cuts"""

ANNOTATION_TRANSFER_SQL = rf"""
WITH {FASTA}, {GFF_CTES},
stems AS (
    SELECT DISTINCT acc, regexp_replace(regexp_replace(acc, '^GC[AF]_', ''), '\.[0-9]+$', '') AS stem,
        acc IN (SELECT acc FROM gff_lines) AS annotated
    FROM (SELECT acc FROM fasta_lines UNION SELECT acc FROM gff_lines)),
offers AS (
    SELECT t.acc, f.acc AS donor_acc, f.line_no, f.lo, f.hi, f.strand, c.bases, c.length_bp
    FROM stems t JOIN stems d USING (stem) JOIN features f ON f.acc = d.acc
        LEFT JOIN named_contigs c ON c.acc = f.acc AND c.seqid = f.seqid AND f.hi <= c.length_bp
    WHERE NOT t.annotated),
strands AS (
    SELECT acc, seqid, bases, false AS flipped FROM named_contigs WHERE seqid <> ''
    UNION ALL SELECT acc, seqid, {reverse_complement("bases")} AS reversed, true FROM named_contigs
    WHERE seqid <> '' AND reversed <> bases),
judged AS (
    SELECT acc, donor_acc, line_no, lo, hi, strand, length_bp, min(seqid) AS seqid, bool_or(flipped) AS flipped,
        CASE WHEN length_bp IS NULL THEN 'unplaced' WHEN count(seqid) = 0 THEN 'unmatched'
            WHEN count(seqid) = 1 THEN 'moved' ELSE 'ambiguous' END AS outcome
    FROM offers LEFT JOIN strands USING (acc, bases) GROUP BY acc, donor_acc, line_no, lo, hi, strand, length_bp),
moved AS (
    SELECT acc, donor_acc, line_no, seqid AS seq_id, if(flipped, length_bp + 1 - hi, lo) AS start_pos,
        if(flipped, length_bp + 1 - lo, hi) AS end_pos,
        CASE WHEN flipped AND strand = '+' THEN '-' WHEN flipped AND strand = '-' THEN '+' ELSE strand END AS strand
    FROM judged WHERE outcome = 'moved')
SELECT acc, donor_acc, line_no, outcome, seq_id, start_pos, end_pos, moved.strand
FROM judged LEFT JOIN moved USING (acc, donor_acc, line_no)"""
