"""Tests for exact and near deduplication, checked against reference SQL and brute-force pairwise comparison."""

import itertools
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from contigrade.llm import corpus_sql, dedup
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    prose,
    make_dataframe,
    split_words,
)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (dedup.exact_duplicates, corpus_sql.EXACT_DUPLICATES_SQL),
        (dedup.near_duplicates, corpus_sql.NEAR_DUPLICATES_SQL),
    ],
    ids=["exact", "near"],
)
def test_matches_sql(spark, given_dir, job, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{given_dir}/documents.parquet'"
        )
        cursor = connection.execute(sql)
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    result = job(spark, given_dir)
    assert result.columns == columns and sort_rows(result.collect()) == sort_rows(
        expected
    )


def brute_force_components(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            min_label, max_label = sorted([components[a], components[b]])
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return sort_rows(
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    )


@pytest.mark.usefixtures("tiny_sizes")
class TestWithoutBroadcastsInTinyBlocks:
    def test_hash_collisions_do_not_merge_different_texts(self, spark, monkeypatch):
        monkeypatch.setattr(dedup, "CELL_ROWS", 4)
        rows = [(100 + i, f"text {i % 40}") for i in range(70)]
        rows += [
            (200 + i, "hot" + " \t\n"[i % 3] * (1 + i % 2) + "copy") for i in range(60)
        ]
        rows += [*EDGE_CASE_ROWS, (100, "a second text under one id")]

        actual = (
            dedup.find_exact_duplicates(make_dataframe(spark, rows), hash_digits=1)
            .drop("text_sha256")
            .collect()
        )

        ids_by_text = {}
        for doc_id, text, *_ in rows:
            if doc_id is not None:
                ids_by_text.setdefault(
                    " ".join(split_words(f"<{text or ''}>")), []
                ).append(doc_id)
        assert sort_rows(actual) == sort_rows(
            (doc_id, min(ids), len(ids), rank == 0)
            for ids in ids_by_text.values()
            for rank, doc_id in enumerate(sorted(ids))
        )

    def test_near_duplicates_match_brute_force(self, spark, monkeypatch):
        """Cover many pairs near the threshold and a chain in which only adjacent texts are near duplicates."""
        monkeypatch.setattr(dedup, "BLOCK_SHINGLES", 4000)
        monkeypatch.setattr(dedup, "BLOCK_DOCUMENTS", 12)
        rng = random.Random(3)
        base = split_words(prose(1, 75))
        long_text = split_words(prose(2, 300))
        texts = [" ".join(long_text[start : start + 100]) for start in range(0, 90, 6)]
        for variant in range(70):
            edited_indices = set(rng.sample(range(len(base)), rng.randint(1, 2)))
            texts.append(
                " ".join(
                    f"v{variant}" if i in edited_indices else word
                    for i, word in enumerate(base)
                )
            )
        texts += [" ".join(base)] * 40 + ["Few Words", "few\nwords", "É", "é"]
        # A Jaccard similarity of 17/20 is exactly 85%, and 16/19 is just below it.
        texts += [
            " ".join(long_text[start:end])
            for start, end in ((200, 221), (200, 224), (250, 270), (250, 273))
        ]
        rng.shuffle(texts)
        rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]

        actual = dedup.find_near_duplicates(
            make_dataframe(spark, rows), threshold_pct=85
        ).collect()

        assert sort_rows(actual) == brute_force_components(
            {row[0]: row[1] for row in rows if row[0] is not None}, 85
        )


def test_documents_sharing_only_boilerplate_are_not_paired(spark, monkeypatch):
    """Any two base documents are 71% similar, so hundreds collide in one bucket. Five have a near duplicate."""
    monkeypatch.setattr(dedup, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(dedup, "BLOCK_DOCUMENTS", 5)
    passage = prose(4, 100)
    texts = {
        doc_id: " ".join([passage, *(f"w{doc_id}-{i}" for i in range(20))])
        for doc_id in range(1000)
    }
    texts |= {1000 + doc_id: f"{texts[doc_id]} more" for doc_id in range(100, 105)}
    assignments_per_pass = []
    candidate_ids = set()
    original_candidates = dedup._candidates

    def spy_candidates(assignments, *args):
        assignments_per_pass.append(assignments.count())
        candidates = original_candidates(assignments, *args)
        candidate_ids.update(row.doc_id for row in candidates.collect())
        return candidates

    monkeypatch.setattr(dedup, "_candidates", spy_candidates)
    actual = dedup.find_near_duplicates(
        make_dataframe(spark, list(texts.items())), threshold_pct=80
    ).collect()

    assert {row.doc_id: row.component_id for row in actual} == {
        doc_id: doc_id % 1000 for doc_id in texts
    }
    assert assignments_per_pass[1] < len(texts)
    assert {
        doc_id for doc_id in texts if 100 <= doc_id % 1000 < 105
    } <= candidate_ids and len(candidate_ids) < len(texts) / 20


def test_size_and_parity_filter_keeps_all_matches_and_prunes_most_near_misses():
    rng = np.random.default_rng(8)
    near_miss_results = []
    sketch_dtype = np.dtype(
        [("size", "i8"), ("parities", "u8", dedup.PARITY_BINS // 64)]
    )
    for size in [1, 2, 17, 20, 5000, 50_000, *rng.integers(20, 600, 600)]:
        shingles = rng.integers(2**64, size=size, dtype=np.uint64)
        left_only, right_only = rng.integers(size * 0.2 + 1, size=2)
        sets = [shingles[right_only:], shingles[: size - left_only]]
        sketches = np.array(
            [
                (len(s), np.frombuffer(dedup.compute_parity_bitmap(s), "u8"))
                for s in sets
            ],
            sketch_dtype,
        )
        (is_candidate,), overlap = (
            dedup.may_reach_threshold(sketches[:1], sketches[1], 85),
            size - left_only - right_only,
        )
        assert is_candidate or 100 * overlap < 85 * size
        if 100 * overlap < 82 * size:
            near_miss_results.append(is_candidate)
    assert len(near_miss_results) > 200 and np.mean(near_miss_results) < 0.02


def test_prefix_buckets_prune_documents_without_a_short_enough_candidate(spark):
    """All texts share 90 shingles. The one with 14 unique shingles matches the passage alone, but no longer text."""
    passage = [f"s{i}" for i in range(94)]
    suffixes = {
        0: ["a"] * 5 + ["b"],
        1: ["a"] * 5 + ["c"],
        2: [f"o{i}" for i in range(14)],
        3: [],
    }
    rows = [
        (doc_id, " ".join(passage + suffix).encode())
        for doc_id, suffix in suffixes.items()
    ]
    for count, expected in ((3, {0, 1}), (4, {0, 1, 2, 3})):
        doc_labels = spark.range(count).select(
            col("id").alias("doc_id"), col("id").alias("label")
        )
        members = dedup._build_prefix_buckets(
            doc_labels, spark.createDataFrame(rows, "doc_id long, text binary"), 85
        )
        assert {row.doc_id for row in members.collect()} == expected


def test_prefix_filter_keeps_pair_exactly_at_threshold(spark):
    """Each pair shares 34 shingles. Three unique shingles per text gives exactly 85% similarity; four gives less."""
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *(f"s{doc_id // 2}-{n}" for n in range(38)),
                    *(f"o{doc_id}-{n}" for n in range(n_unique)),
                ]
            ),
        )
        for doc_id, n_unique in enumerate([3, 3, 4, 4])
    ]
    doc_labels = spark.range(4).select(
        col("id").alias("doc_id"), col("id").alias("label")
    )
    texts = spark.createDataFrame(
        [(doc_id, text.encode()) for doc_id, text in rows], "doc_id long, text binary"
    )
    members = dedup._build_prefix_buckets(doc_labels, texts, 85)
    candidates = members.join(dedup._find_candidate_buckets(members), "bucket")
    assert sorted(row.doc_id for row in candidates.collect()) == [0, 1]


def test_templated_documents_match_brute_force_and_assignments_scale_linearly(
    spark, monkeypatch
):
    """Each document is a shared 100-word template with three slots, each filled with one of 30 fixed phrases."""
    monkeypatch.setattr(dedup, "BLOCK_SHINGLES", 25_000)
    monkeypatch.setattr(dedup, "BLOCK_DOCUMENTS", 68)
    rng = random.Random(11)
    template = [f"p{i}" for i in range(100)]

    def make_document() -> str:
        phrases = [
            [f"s{slot}-{choice}-{n}" for n in range(6)]
            for slot, choice in enumerate(rng.sample(range(30), 3))
        ]
        parts = [
            template[25 * slot : 25 * slot + 25] + phrase
            for slot, phrase in enumerate([*phrases, []])
        ]
        return " ".join(itertools.chain(*parts))

    documents = [make_document() for _ in range(1600)]
    assignments_per_pass = []
    original_confirmed_links = dedup._confirmed_links

    def spy_confirmed_links(assignments, *args):
        assignments_per_pass.append(assignments.count())
        return original_confirmed_links(assignments, *args)

    monkeypatch.setattr(dedup, "_confirmed_links", spy_confirmed_links)
    for count in (800, 1600):
        texts = dict(enumerate(documents[:count]))
        actual = dedup.find_near_duplicates(
            make_dataframe(spark, list(texts.items())), threshold_pct=85
        ).collect()
        assert sort_rows(actual) == brute_force_components(texts, 85)
    assert sum(assignments_per_pass[2:]) < 2.3 * sum(assignments_per_pass[:2])


def test_id_with_two_texts_joins_only_one_component(spark):
    text_a, text_b = prose(5, 60), prose(6, 60)
    rows = [(0, text_a), (1, text_a), (1, text_b), (2, text_b), (3, f"{text_b} more")]
    actual = {
        row.doc_id: row.component_id
        for row in dedup.find_near_duplicates(make_dataframe(spark, rows)).collect()
    }
    assert actual in ({0: 0, 1: 0, 2: 2, 3: 2}, {0: 0, 1: 1, 2: 1, 3: 1})


def test_exact_dedup_uses_no_python_udfs(spark, given_dir, capsys):
    dedup.exact_duplicates(spark, given_dir).explain()
    plan = capsys.readouterr().out
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow"))


def test_exact_dedup_preserves_columns_and_removes_duplicate_rows(spark):
    documents = make_dataframe(
        spark,
        [(3, "a  b"), (1, "a\nb"), (2, None), (4, ""), (5, "c"), (5, "c"), (None, "d")],
    )
    deduplicated = dedup.drop_exact_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert sort_rows(deduplicated.select("doc_id", "text").collect()) == [
        (1, "a\nb"),
        (2, None),
        (5, "c"),
    ]


def test_exact_dedup_keeps_unique_text_sharing_an_id_with_a_duplicate(spark):
    deduplicated = dedup.drop_exact_duplicates(
        make_dataframe(spark, [(1, "a"), (1, "b"), (2, "a"), (2, "c"), (3, "b")])
    )
    assert sort_rows(deduplicated.select("doc_id", "text").collect()) == [
        (1, "a"),
        (1, "b"),
        (2, "c"),
    ]


def test_minhash_match_rate_approximates_jaccard_similarity():
    hasher = dedup.MinHasher(85)
    match_counts = []
    band_collisions = []
    for seed in range(300):
        words = [f"{seed}w{i}".encode() for i in range(204)]
        full_sig, subset_sig = (
            hasher.minima(dedup.hash_shingles(b" ".join(part)))
            for part in (words, words[:174])
        )
        match_counts.append((full_sig == subset_sig).sum())
        band_collisions.append(
            (full_sig == subset_sig).reshape(hasher.bands, -1).all(axis=1).any()
        )
    assert np.mean(match_counts) / hasher.size == pytest.approx(0.85, abs=0.01)
    assert min(match_counts) >= hasher.min_agreeing and all(band_collisions)


def test_empty_table(spark):
    assert (
        dedup.drop_near_duplicates(
            dedup.drop_exact_duplicates(make_dataframe(spark, []))
        ).collect()
        == []
    )
