"""Small input tables covering edge cases. All names, sequences and malformed text are synthetic test data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TIME = pa.timestamp("us")
VERSION_COLUMNS = {
    "lineage": TEXT,
    "written_at": TIME,
    "arrived_at": TIME,
    "file_text": TEXT,
}
SCHEMAS = {
    "manifest_lines": {"line_no": LONG, "line_text": TEXT},
    "taxonomy_files": {"species": TEXT, "file_text": TEXT},
    "taxa": {
        "taxid": LONG,
        "parent_taxid": LONG,
        "taxon_rank": TEXT,
        "taxon_name": TEXT,
    },
    "fasta_lines": {"acc": TEXT, "line_no": LONG, "line_text": TEXT},
    "gff_lines": {"acc": TEXT, "line_no": LONG, "line_text": TEXT},
    "qc_files": {
        "file_id": LONG,
        "species": TEXT,
        "acc": TEXT,
        "kind": TEXT,
        **VERSION_COLUMNS,
    },
    "benchmark_files": {
        "file_id": LONG,
        "species": TEXT,
        "acc": TEXT,
        "rule_name": TEXT,
        **VERSION_COLUMNS,
    },
    "artifacts": {
        "file_path": TEXT,
        "size_bytes": LONG,
        "modified_at": TIME,
        "incomplete": pa.bool_(),
    },
    "markers": {
        "marker_id": LONG,
        "lineage": TEXT,
        "score_cutoff": DOUBLE,
        "length_cutoff": INT,
    },
    "marker_hits": {
        "acc": TEXT,
        "marker_id": LONG,
        "seq_id": TEXT,
        "hit_start": LONG,
        "hit_end": LONG,
        "strand": TEXT,
        "score": DOUBLE,
        "aligned_length": INT,
    },
    "protein_hits": {
        "acc": TEXT,
        "transcript_id": TEXT,
        "db_tag": TEXT,
        "subject_id": TEXT,
        "subject_taxid": LONG,
        "identity_pct": DOUBLE,
        "aligned_length": INT,
        "evalue": DOUBLE,
        "bitscore": DOUBLE,
    },
    "transcript_calls": {
        "acc": TEXT,
        "transcript_id": TEXT,
        "coding_score": DOUBLE,
        "domains": pa.list_(TEXT),
        "transposon": pa.bool_(),
    },
}

NAN = float("nan")
# Daylight saving time starts in North America on this night.
START_TIME = datetime(2025, 3, 9, 1, 0)
LINEAGES = ["embryophyta_odb10", "viridiplantae_odb10"]
SAMPLES = [
    *[
        ("Alba_una", acc)
        for acc in ("GCA_1.9", "GCA_1.10", "GCA_1.012", "GCF_1.9", "GCA_2.1", "GCA_3.1")
    ],
    *[("Béta_×_dua", acc) for acc in ("GCA_4.1", "GCA_5.1", "GCA_6.1", "GCA_2.1")],
    ("Gamma tria [x]+<b>", "007"),
    ("_hidden", "GCA_%41:1"),
    ("../escape", "a/b"),
    ("Delta", ""),
    ("Delta", "GCA_never.1"),
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables not passed in are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            folder / f"{name}.parquet",
            row_group_size=500,
        )
    return str(folder)


def number_lines(acc: str, lines: list[str]) -> list[tuple]:
    return [(acc, line_no, text) for line_no, text in enumerate(lines, 1)]


def reverse_complement(bases: str) -> str:
    return bases.translate(str.maketrans("ACGT", "TGCA"))[::-1]


def random_bases(rng: random.Random, length: int, alphabet: str = "ACGT") -> str:
    return "".join(rng.choices(alphabet, k=length))


def _make_line_rows(rng: random.Random, files: dict[str, list[str]]) -> list[tuple]:
    """Build line rows with occasional whitespace padding, gaps in line numbers and out-of-order rows."""
    rows = []
    for acc, lines in files.items():
        line_no = rng.choice([-3, 0, 1])
        for text in lines:
            rows.append(
                (
                    acc,
                    line_no,
                    rng.choice(["{}"] * 12 + ["{}\r", "  {}", "\t{} \t"]).format(text),
                )
            )
            line_no += rng.choice([1] * 20 + [2, 40])
    return sorted(rows, key=lambda row: rng.random() < 0.1)


def _make_fasta_lines(rng: random.Random) -> list[tuple]:
    def make_scaffold(num_segments: int) -> str:
        gaps = ["N", "n" * 9, "N" * 10, "Nn" * 150, "R", "ß", "\U0001f9ec", ""]
        return "".join(
            random_bases(
                rng,
                rng.choice([1, 30, 250, 499, 500, 700]),
                rng.choice(["ACGT", "ACGT", "acgt"]),
            )
            + rng.choice(gaps)
            for _ in range(num_segments)
        )

    def format_record(header: str | None, bases: str) -> list[str]:
        width = rng.choice([7, 60, 80, 10_000])
        lines = [] if header is None else [f">{header}"]
        for start in range(0, len(bases), width):
            lines += [bases[start : start + width]] + [""] * rng.choice(
                [0] * 30 + [1, 20]
            )
        return lines

    seq_a = random_bases(rng, 1234)
    seq_b = random_bases(rng, 600)
    seq_c = random_bases(rng, 500)
    mutated = seq_a[:700] + reverse_complement(seq_a[700]) + seq_a[701:]
    genomes = {
        "GCA_1.9": [
            ("c1 Chromosome 1", seq_a),
            ("c2", seq_b),
            ("c2 again", seq_b),
            ("c3", "ACGT"),
        ],
        "GCA_1.10": [
            ("c2", seq_b.lower()),
            ("c1", reverse_complement(seq_a)),
            ("c4", seq_c),
        ],
        "GCA_1.012": [("c1", mutated), ("c3", "acgt")],
        "GCF_1.9": [("c1", reverse_complement(seq_c)), ("c2", "N" * 900)],
        "GCA_2.1": [
            (None, "NN" + make_scaffold(2)),
            ("c1", ""),
            ("c1\tCHROMOSOME a->b", make_scaffold(25)),
            ("", make_scaffold(1)),
            (" no id", "N" * 900),
            *[
                (f"c{number} scaffold", make_scaffold(rng.choice([1, 2])))
                for number in range(2, 40)
            ],
            *[("same", random_bases(rng, 500)) for _ in range(40)],
        ],
        "GCA_4.1": [("c1", ""), ("c2 chromosome", "")],
        "GCA_5.1": [("c1", "ACGTN" * 20)],
        "GCA_6.1": [("c1", "N" * 900)],
    }
    for acc in ("007", "GCA_%41:1", "a/b", "", "GCA_unlisted.1"):
        genomes[acc] = [("c1", make_scaffold(4)), ("c2", make_scaffold(2))]
    files = {
        acc: [line for pair in records for line in format_record(*pair)]
        for acc, records in genomes.items()
    }
    return _make_line_rows(rng, {**files, "GCA_3.1": ["", " "]})


def _make_gff_lines(rng: random.Random) -> list[tuple]:
    def make_feature(
        feature_type: str, attributes: str, length: int | None = None
    ) -> str:
        start = rng.choice(
            [1, 100, 101, 200, 201, rng.randint(1, 600), rng.randint(1, 600)]
        )
        end = start + (length or rng.choice([1, 2, 50, 100, rng.randint(3, 450)])) - 1
        seqid = rng.choice(["c1"] * 6 + ["c2", "zz"])
        score = rng.choice([".", "0.5", "1e3", "nan"])
        source = rng.choice([".", "maker"])
        strand = rng.choice("++--.?")
        phase = rng.choice("0012.3")
        return "\t".join(
            map(
                str,
                [
                    seqid,
                    source,
                    feature_type,
                    start,
                    end,
                    score,
                    strand,
                    phase,
                    attributes,
                ],
            )
        )

    def pick_parents(prefix: str, count: int) -> str:
        num_parents = rng.choice([1, 1, 1, 2])
        return ",".join(
            rng.choice([f"{prefix}{rng.randrange(count)}"] * 9 + [""])
            for _ in range(num_parents)
        )

    files = {
        "GCA_6.1": ["##gff-version 3", "not a feature"],
        "GCA_5.1": [make_feature("region", "Name=x")],
    }
    for acc in (
        "GCA_1.9",
        "GCA_1.10",
        "GCA_2.1",
        "GCA_4.1",
        "007",
        "a/b",
        "",
        "GCA_never.1",
        "GCA_unlisted.1",
    ):
        count = 30 if acc == "GCA_2.1" else 6
        notes = [
            "",
            ";Note=",
            ";Note=a%3Bb+c 5% %CE%B1%2541",
            ";Note=x;Note=y=z;loose",
            ";=v; ID =w",
        ]
        lines = [
            "##sequence-region c1 1 9",
            "##sequence-region\t zz",
            "##sequence-region",
            "##sequence-regions c1",
            "",
        ]
        lines += [
            make_feature(
                "gene", f"ID=x; ID=g{rng.randrange(count)} {rng.choice(notes)}"
            )
            for _ in range(count)
        ]
        lines += [
            make_feature("gene", "ID=vast", 999_999_999_000),
            make_feature("gene", "ID="),
            make_feature("Gene", "ID=g1"),
        ]
        lines += [
            make_feature(
                "mRNA", f"Parent={pick_parents('g', count)};ID=t{rng.randrange(count)}"
            )
            for _ in range(2 * count)
        ]
        types = (
            ["exon"] * 5 + ["CDS"] * 3 + ["cds", "five_prime_UTR", "three_prime_UTR"]
        )
        lines += [
            make_feature(
                rng.choice(types), f"ID=p{n % 9};Parent={pick_parents('t', count)}"
            )
            for n in range(6 * count)
        ]
        lines += [
            make_feature("link", f"ID=k{n};Parent=k{n + 1}") for n in range(count)
        ] + [make_feature("link", f"ID=k{count}")]
        lines += [
            make_feature("loop", attrs)
            for attrs in ("ID=a;Parent=b", "ID=b;Parent=a,k2", "ID=c;Parent=c")
        ]
        lines += [
            f"c1\t.\tgene\t{span}\t.\t+\t.\tID=bad"
            for span in ("0\t5", "9\t5", "+1\t5", "1\t" + "1" * 13, "1")
        ]
        lines += [
            "#" + make_feature("gene", "ID=comment"),
            make_feature("gene", ""),
            *rng.sample(lines, 4),
        ]
        files[acc] = rng.sample(lines, len(lines))
    return _make_line_rows(rng, files)


def _make_file_versions(
    rng: random.Random, keys: list[tuple], make_text
) -> list[tuple]:
    """Generate up to three versions per key, with timestamp ties, empty or null text, late arrivals and duplicates."""
    rows = []
    for key in keys:
        for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3])):
            written_at = START_TIME + timedelta(
                hours=rng.choice([0, 0, 0, 1, 6, 12, 30]),
                seconds=rng.choice([0, 0, 60, 60.5]),
            )
            text = rng.choice([make_text(key[2])] * 12 + ["", None])
            rows.append(
                (
                    *key,
                    written_at,
                    written_at + timedelta(hours=rng.randrange(200)),
                    text,
                )
            )
    rows = [
        (file_id, *row)
        for file_id, row in zip(rng.sample(range(-5, 2000), len(rows)), rows)
    ]
    return rows + rng.sample(rows, 10)


def _make_tsv(rng: random.Random, columns: list[str], values: list[str]) -> str:
    header = rng.sample(columns, rng.randint(len(columns) - 3, len(columns)))
    widths = [len(header)] * 12 + [1, len(header) + 1]
    rows = [
        rng.choices(values, k=rng.choice(widths))
        for _ in range(rng.choice([0, 1, 1, 1, 3]))
    ]
    lines = (
        ["  "] * rng.choice([0, 0, 1])
        + ["\t".join(row) for row in [header, *rows]]
        + [""]
    )
    return rng.choice([rng.choice(["\n", "\r\n", "\r"]).join(lines)] * 20 + [" \n"])


def _make_qc_files(rng: random.Random) -> list[tuple]:
    def make_scores() -> str:
        complete_pct = rng.choice(["98.5", "98.5", "71", "55.", "80.2", "1.2.3"])
        num_markers = rng.choice(["425"] * 5 + ["9" * 25])
        return f"C:{complete_pct}%[S:50.0%,D:.5%],F:1.5%,M:0%,n:{num_markers}"

    def make_text(kind: str) -> str:
        if kind == "completeness":
            return rng.choice(
                [f"# notes\n\t{make_scores()},E:1%\n{make_scores()}"] * 6
                + [make_scores().replace(",", ", ")]
            )
        if kind == "annotation":
            columns = [
                "Species",
                "Accession",
                "species",
                "Genes",
                "Genes",
                "omark protein",
                "tremBL",
                "a.b `c`",
                "",
            ]
            columns += [f"Annotation_BUSCO_{lineage}" for lineage in LINEAGES]
            return _make_tsv(
                rng,
                columns,
                [
                    make_scores(),
                    make_scores(),
                    make_scores(),
                    "12",
                    ' "q" <i>',
                    "NA",
                    "",
                    "None",
                    "na",
                ],
            )
        names = [
            "Assembly",
            "Total length",
            "Total length (>= 0 bp)",
            "# contigs",
            "N50",
            "N50",
            "L90",
            "GC (%)",
            "",
        ]
        edge_cases = [
            "1,204",
            " 3.5 Mb",
            "",
            "-",
            "0",
            "-0",
            "7\textra",
            "1e3",
            "1e999",
            "é",
            " 12 ",
            "12",
        ]
        values = [
            rng.choice([str(rng.randint(1, 10**9))] * 2 + [rng.choice(edge_cases)])
            for _ in names
        ]
        lines = [
            f"{name}\t{value}"
            for name, value in zip(names, values)
            if rng.random() < 0.9
        ]
        return rng.choice(["\n", "\r\n", "\r"]).join([*lines, "N50"])

    kinds = [
        ("metrics", None),
        ("metrics", LINEAGES[0]),
        ("annotation", None),
        ("unheard_of", None),
    ]
    kinds += [
        ("completeness", lineage)
        for lineage in [*LINEAGES, "embryophyta_odb12", None, "metrics"]
    ]
    return _make_file_versions(
        rng,
        [
            (*sample, *kind)
            for sample in [*SAMPLES, ("Stray", "GCA_1.9")]
            for kind in kinds
        ],
        make_text,
    )


def _make_benchmark_files(rng: random.Random) -> list[tuple]:
    values = [
        "59.7",
        "2.5",
        "3.5",
        "3600",
        "21600",
        "90061.2",
        " 60 ",
        "0.1",
        "1e4",
    ] * 3
    values += ["-4", "0", "3e6", "NA", "-", "12,5"]
    rules = [
        ("quast", None),
        ("quast", LINEAGES[0]),
        ("gaqet", None),
        ("busco", None),
        ("unheard_of", None),
    ]
    rules += [("busco", lineage) for lineage in [*LINEAGES, "fungi_odb10"]]
    keys = [
        (*sample, *rule)
        for sample in [*SAMPLES, ("Stray", "GCA_1.9")]
        for rule in rules
    ]
    return _make_file_versions(
        rng,
        keys,
        lambda _: _make_tsv(
            rng, ["s", "s", "S", "cpu_time", "max_rss", "io_in", "io_out"], values
        ),
    )


def _make_artifacts(rng: random.Random) -> list[tuple]:
    models_dir = "03_Annotations/01_Gene_model_annotations/00_NCBI_RefSeq"
    paths = {
        "notes.txt",
        "run/results/report/x.tsv",
        "run/results//a/genome/a.fna",
        "downloads/x.fna",
    }
    for species, acc in [*SAMPLES[:-1], ("Stray", "GCA_1.9")]:
        for folder, genome_dir, gff_dir, qc_dir, gaqet_dir in (
            (
                f"run/results/{species}/{acc}/",
                "genome",
                "genome",
                "AssemblyQC",
                "AnnotationQC/gaqet",
            ),
            (
                f"BySpecies/{species}/01_Genomes/{acc}/",
                "00_SourceFiles",
                models_dir,
                "01_Assembly_QC",
                models_dir,
            ),
        ):
            names = [
                f"{genome_dir}/{acc}.fna",
                f"{genome_dir}/{acc}.gff3",
                f"{genome_dir}/{acc}xfna",
                f"{genome_dir}/{acc.replace('.', 'x')}0.fna",
                f"{genome_dir}/.cache",
            ]
            names += [
                f"{genome_dir}/{species}_{acc}_asb.{ext}"
                for ext in ("fasta", "fasta.gz", "equiv_seqID.txt", "FASTA")
            ]
            names += [
                f"{gff_dir}/{species}_{acc}_asb.gff3",
                f"{gff_dir}/{species}_{acc}_asb.gff3.gz",
                f"{gaqet_dir}/{species}_{acc}_GAQET.stats.tsv",
            ]
            names += [
                f"{qc_dir}/quast/report.tsv",
                f"{qc_dir}/assembly_stats/stats.txt",
            ]
            for lineage in [*LINEAGES, "f"]:
                names += [
                    f"{qc_dir}/busco/{lineage}/{acc}/short_summary.specific.{name}.{acc}.txt"
                    for name in (lineage, "g")
                ]
            paths.update(folder + name for name in names if rng.random() < 0.85)
        names = ["b.fna", "data/B.fna", "a.FNA", "a.fna.gz", "deep/er/x.gff", "a.gff3"]
        paths.update(f"downloads/{acc}/{name}" for name in names if rng.random() < 0.5)
    return [
        (
            path,
            rng.choice([None, 0, 5, 5, 5, 7]),
            START_TIME + timedelta(seconds=rng.random() < 0.1),
            rng.random() < 0.08,
        )
        for path in sorted(paths)
    ]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, covering every data quality issue that the jobs are meant to handle."""
    rng = random.Random(seed)
    accs = sorted({acc for _, acc in SAMPLES} | {"GCA_unlisted.1"})

    suffixes = ["", "", "\tNA", "\t na \tna", "\t 25 \t Ab", "\t\t\textra"]
    suffixes += ["\t025\tC%d$1", "\t41\tAt", "\ttxid3", "\t51\r"]
    manifest = [
        f"{species}\t{acc}{rng.choice(suffixes if acc else suffixes[2:])}"
        for species, acc in SAMPLES + SAMPLES[3:6]
    ]
    manifest += [
        "# a\tcomment",
        " #Alba_una\tGCA_9.1",
        "",
        "\t\t",
        "Alba_una GCA_8.1",
        "\tlonely\t",
    ]
    rng.shuffle(manifest)

    # The taxonomy has a long chain below two nested kingdoms, a separate kingdom, a cycle, and a missing parent.
    ranks = {
        n: "kingdom" if n in (2, 4) else rng.choice(["family", None])
        for n in range(1, 26)
    }
    taxa = [(n, max(n - 1, 1), rank, f"t{n}") for n, rank in ranks.items()]
    taxa += [
        (30, 1, "kingdom", None),
        (31, 30, "species", "s"),
        (40, 41, "genus", "a"),
        (41, 42, None, "b"),
    ]
    taxa += [(42, 40, "order", "c"), (51, 50, "species", "orphan")]

    markers = [(n, [*LINEAGES, "fungi_odb10"][n % 3], 50.0, 30) for n in range(14)] + [
        (99, "unsearched_odb10", 1.0, 1)
    ]
    return {
        "manifest_lines": [
            (3 * line_no, text) for line_no, text in enumerate(manifest)
        ],
        "taxonomy_files": [
            ("Alba_una", '{\n "parent": {"taxid": 3},\n "taxid": 24\n}\n'),
            ("Béta_×_dua", '{"taxid": "31"}'),
            (
                "Gamma tria [x]+<b>",
                rng.choice(['{"taxid": 7} and more', '[{"taxid": 7}]', '{"taxid": 7']),
            ),
            (
                "_hidden",
                rng.choice(
                    [
                        '{"taxid": 7.5}',
                        '{"taxid": true}',
                        '{"TaxID": 7}',
                        '{"taxid": ""}',
                    ]
                ),
            ),
            ("Delta", rng.choice(["", None])),
            ("Stray", '{"taxid": 2}'),
        ],
        "taxa": taxa,
        "fasta_lines": _make_fasta_lines(rng),
        "gff_lines": _make_gff_lines(rng),
        "qc_files": _make_qc_files(rng),
        "benchmark_files": _make_benchmark_files(rng),
        "artifacts": _make_artifacts(rng),
        "markers": markers,
        "marker_hits": [
            (
                rng.choice(accs[1:]),
                rng.randrange(16),
                rng.choice(["c1", "c2", "c9"]),
                rng.choice([-5, 100, 700]),
                rng.choice([99, 650]),
                None,
                rng.choice([49.9, 50.0, 80.0, 80.0, NAN, None]),
                rng.choice([29, 30, 30, None]),
            )
            for _ in range(700)
        ],
        "protein_hits": [
            (
                rng.choice(accs),
                f"t{rng.randrange(8)}",
                rng.choice(["TREMBL", "TREMBL", "SWISSPROT", "trembl"]),
                f"s{rng.randrange(120)}",
                rng.choice([None, 3, 10, 25, 31, 40, 77]),
                rng.choice([49.9, 50.0, 90.0, NAN, None]),
                None,
                rng.choice([0.0, 1e-9, 1e-5, 2e-5, NAN, None]),
                rng.choice([10.0, 20.0, NAN, None]),
            )
            for _ in range(700)
        ],
        "transcript_calls": [
            (
                rng.choice(accs),
                f"t{rng.randrange(8)}",
                rng.choice([0.1, 0.49, 0.5, NAN, None]),
                rng.choice(
                    [None, [], [None], ["d1", "d1"], ["d1", "d2"], ["d3", None]]
                ),
                rng.choice([True, False, False, None]),
            )
            for _ in range(150)
        ],
    }
