"""Test the approximate and ML jobs against brute-force results and on held-out data."""

import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from contigrade.operators.assembly import contig_length_quantiles, thinned_length_curve
from contigrade.operators.classifiers import (
    coding_potential_model,
    transposon_classifier,
)
from contigrade.operators.comparison import (
    sequence_redundancy_estimate,
    similar_assemblies,
)
from contigrade.operators.proteins import distinct_hit_estimates
from contigrade.operators.ranking import assembly_quality_tiers
from tests.awkward_tables import (
    START_TIME,
    number_lines,
    reverse_complement,
    random_bases,
    write_tables,
)
from tests.helpers import read_contigs_by_accession


def extract_canonical_kmers(sequences: list[str]) -> list[str]:
    kmers = [
        kmer.upper()
        for bases in sequences
        for kmer in re.findall("(?=([ACGTacgt]{21}))", bases)
    ]
    return [min(kmer, reverse_complement(kmer)) for kmer in kmers]


def compute_roc_auc(scores: pd.DataFrame) -> float:
    labelled = scores.dropna()
    positives, negatives = (
        labelled.probability[labelled.label == label].to_numpy()
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives) + 1).mean() / 2


@pytest.fixture(scope="module")
def genomes_dir(tmp_path_factory, awkward_rows):
    """Write the edge-case genomes, progressively mutated strains, duplicate genomes and a fragmented assembly."""
    rng = random.Random(5)
    rows = list(awkward_rows["fasta_lines"])
    strain = list(random_bases(rng, 6000))
    for i in range(8):
        rows += number_lines(
            f"strain{i}", [">c", *re.findall(".{1,70}", "".join(strain))]
        )
        for position in rng.sample(range(6000), 25):
            strain[position] = rng.choice("ACGT")
    duplicate_seq = random_bases(rng, 23)
    for i in range(6):
        rows += number_lines(
            f"twin{i}",
            [
                ">c",
                reverse_complement(duplicate_seq) if i % 2 else duplicate_seq.lower(),
            ],
        )
    fragments = [
        random_bases(rng, int(rng.paretovariate(1.5) * 15)) for _ in range(1500)
    ]
    rows += number_lines(
        "shattered", [line for bases in fragments for line in (">f", bases)]
    )
    return write_tables(tmp_path_factory.mktemp("genomes"), fasta_lines=rows)


@pytest.mark.usefixtures("tiny_sizes")
class TestSequenceSketches:
    def test_quantile_rank_error_is_within_one_percent(self, spark, genomes_dir):
        lengths = {
            acc: sorted(map(len, contigs))
            for acc, contigs in read_contigs_by_accession(genomes_dir).items()
        }
        rows = contig_length_quantiles(spark, genomes_dir).collect()
        assert {(row.acc, row.pct) for row in rows} == set(
            itertools.product(lengths, (10, 25, 50, 75, 90, 99))
        )
        for row in rows:
            ranks = [
                rank
                for rank, length in enumerate(lengths[row.acc], 1)
                if length == row.length_bp
            ]
            assert row.contigs == len(lengths[row.acc])
            assert (
                min(abs(rank - row.contigs * row.pct / 100) for rank in ranks)
                <= 0.01 * row.contigs + 1
            )

    def test_downsampled_curve_keeps_exact_points_at_one_percent_resolution(
        self, spark, genomes_dir
    ):
        sampled_points = defaultdict(dict)
        for row in thinned_length_curve(spark, genomes_dir).collect():
            sampled_points[row.acc][row.contig_index] = row.cumulative_bp
        for acc, contigs in read_contigs_by_accession(genomes_dir).items():
            curve = dict(
                enumerate(
                    itertools.accumulate(sorted(map(len, contigs), reverse=True)), 1
                )
            )
            assert sampled_points[acc].items() <= curve.items()
            assert {1, len(curve)} <= sampled_points[acc].keys() and len(
                sampled_points[acc]
            ) <= 101
            for index, cumulative_bp in curve.items():
                last_sampled_bp = sampled_points[acc][
                    max(rank for rank in sampled_points[acc] if rank <= index)
                ]
                assert (cumulative_bp - last_sampled_bp) * 100 <= curve[len(curve)]

    def test_kmer_totals_are_exact_and_distinct_counts_within_tolerance(
        self, spark, genomes_dir
    ):
        kmers = {
            acc: extract_canonical_kmers(contigs)
            for acc, contigs in read_contigs_by_accession(genomes_dir).items()
        }
        rows = sequence_redundancy_estimate(spark, genomes_dir).collect()
        assert {row.acc: row.total_words for row in rows} == {
            acc: len(acc_kmers) for acc, acc_kmers in kmers.items() if acc_kmers
        }
        for row in rows:
            assert row.distinct_words == pytest.approx(
                len(set(kmers[row.acc])), rel=0.05, abs=2
            )
            assert (
                0
                <= row.redundancy
                == pytest.approx(1 - row.distinct_words / row.total_words)
            )

    def test_similar_pairs_are_reported_once_with_accurate_jaccard_estimates(
        self, spark, genomes_dir
    ):
        kmers = {
            acc: set(extract_canonical_kmers(contigs))
            for acc, contigs in read_contigs_by_accession(genomes_dir).items()
        }
        exact_jaccard = {
            (a, b): len(kmers[a] & kmers[b]) / len(kmers[a] | kmers[b])
            for a, b in itertools.combinations(
                sorted(acc for acc in kmers if kmers[acc]), 2
            )
        }
        rows = similar_assemblies(spark, genomes_dir).collect()
        estimated_jaccard = {(row.acc_a, row.acc_b): row.similarity for row in rows}
        assert len(estimated_jaccard) == len(rows) > 30
        assert {
            pair for pair, similarity in exact_jaccard.items() if similarity >= 0.6
        } <= estimated_jaccard.keys()
        for pair, similarity in estimated_jaccard.items():
            assert exact_jaccard[pair] >= 0.4 and similarity == pytest.approx(
                exact_jaccard[pair], abs=0.07
            )


def test_hit_estimates_aggregate_accessions_by_species(spark, tmp_path):
    rng = random.Random(3)
    accs_by_species = {"A": ["x", "y"], "B": ["y"]}
    hits = [
        (
            rng.choice("xyz"),
            f"t{rng.randrange(9000)}",
            rng.choice("PPPQ"),
            rng.choice(["", f"s{rng.randrange(9000)}"]),
        )
        + (
            None,
            None,
            None,
            rng.choice([1e-5, 1e-9, 1e-9, 0.1, None, float("nan")]),
            None,
        )
        for _ in range(60_000)
    ]
    manifest = list(enumerate(["A\tx", "A\ty", "A\ty", "B\ty", "C\tunsearched"]))
    rows = distinct_hit_estimates(
        spark, write_tables(tmp_path, manifest_lines=manifest, protein_hits=hits)
    ).collect()

    assert sorted((row.species, row.db_tag) for row in rows) == list(
        itertools.product("AB", "PQ")
    )
    significant_hits = [hit for hit in hits if hit[7] in (1e-5, 1e-9)]
    for row in rows:
        group_hits = [
            hit
            for hit in significant_hits
            if hit[0] in accs_by_species[row.species] and hit[2] == row.db_tag
        ]
        assert row.hit_rows == len(group_hits)
        assert row.proteins == pytest.approx(
            len({hit[:2] for hit in group_hits}), rel=0.05
        )
        assert row.subjects == pytest.approx(
            len({hit[3] for hit in group_hits}), rel=0.05
        )


@pytest.mark.parametrize(
    ("job", "least_auc"),
    [(coding_potential_model, 0.85), (transposon_classifier, 0.70)],
)
def test_classifier_meets_min_auc_on_held_out_accessions(
    spark, given_dir, tmp_path, job, least_auc
):
    scores = job(spark, given_dir, str(tmp_path)).toArrow().to_pandas()
    assert scores.probability.between(0, 1).all() and scores.label.isna().any()
    assert not scores.duplicated(["acc", "transcript_id"]).any()
    assert compute_roc_auc(scores) >= least_auc
    assert pd.read_parquet(tmp_path / "quality").auc[0] == pytest.approx(
        compute_roc_auc(scores), abs=0.005
    )


@pytest.mark.usefixtures("tiny_sizes")
class TestNoAccessionLearnsFromItself:
    @staticmethod
    def probabilities(spark, data_dir, calls) -> dict[tuple[str, str], float]:
        rows = transposon_classifier(
            spark, write_tables(data_dir, transcript_calls=calls)
        ).collect()
        return {(row.acc, row.transcript_id): row.probability for row in rows}

    def test_flipping_accession_labels_only_affects_other_accessions(
        self, spark, tmp_path, awkward_rows
    ):
        calls = awkward_rows["transcript_calls"]
        flipped_calls = [
            (*call[:4], not call[4]) if call[0] == "GCA_2.1" else call for call in calls
        ]
        before = self.probabilities(spark, tmp_path / "before", calls)
        after = self.probabilities(spark, tmp_path / "after", flipped_calls)
        assert before.keys() == {call[:2] for call in calls}
        changed_accs = {
            acc
            for (acc, transcript_id), probability in before.items()
            if after[acc, transcript_id] != probability
        }
        assert changed_accs and "GCA_2.1" not in changed_accs

    def test_probability_is_half_when_training_data_lacks_a_class(
        self, spark, tmp_path
    ):
        calls = [("a", "t1", None, ["gag"], True), ("a", "t2", None, ["kinase"], False)]
        calls += [
            ("b", "t1", None, ["gag"], False),
            ("c", "t1", None, ["kinase"], None),
        ]
        probabilities = self.probabilities(spark, tmp_path, calls)
        assert probabilities["a", "t1"] == probabilities["a", "t2"] == 0.5
        assert probabilities["c", "t1"] < 0.5 < probabilities["b", "t1"]


def test_quality_tiers_are_compact_clusters_ordered_by_contiguity(spark, given_dir):
    tiers = assembly_quality_tiers(spark, given_dir).toArrow().to_pandas()
    features = tiers[["log_n50", "log_contigs", "complete_pct"]]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(tiers.tier).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert (
        list(centroids.index) == [1, 2, 3] and centroids.log_n50.is_monotonic_decreasing
    )
    assert (squared_distances.argmin(axis=1) + 1 == tiers.tier).all()
    assert (
        squared_distances.min(axis=1).sum()
        <= (scaled_features.to_numpy() ** 2).sum() / 2
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([], []),
        ([(7, 3, 9.1), (7, 3, 9.1), (0, 3, 9.1), ("-", 3, 9.1)], [1, 1]),
        ([(7, 3, 9.1), (900, 2, 80), (7, 3, 9.1)], [2, 1, 2]),
        ([(5, 3, 9.1)] * 20 + [(6, 3, 9.1), (9000, 3, 9.1)], [3] * 20 + [2, 1]),
    ],
)
def test_quality_tiers_with_few_distinct_points(spark, tmp_path, points, expected):
    manifest, qc_files = [], []
    for i, (n50, num_contigs, complete_pct) in enumerate(points):
        sample = ("S", f"a{i:02d}")
        scores = f"C:{complete_pct}%[S:9%,D:0%],F:0%,M:0%,n:5"
        manifest.append((i, "\t".join(sample)))
        qc_files.append(
            (
                2 * i,
                *sample,
                "metrics",
                None,
                START_TIME,
                START_TIME,
                f"N50\t{n50}\n# contigs\t{num_contigs}",
            )
        )
        qc_files.append(
            (
                2 * i + 1,
                *sample,
                "completeness",
                "embryophyta_odb10",
                START_TIME,
                START_TIME,
                scores,
            )
        )
    tiers_df = assembly_quality_tiers(
        spark, write_tables(tmp_path, manifest_lines=manifest, qc_files=qc_files)
    )
    assert [row.tier for row in tiers_df.orderBy("acc").collect()] == expected
