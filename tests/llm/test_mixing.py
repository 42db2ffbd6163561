"""Tests for source mixing against a pure-Python reference that loops over each source's documents."""

from collections import Counter

import pytest

from contigrade.llm.mixing import apply_mix, plan_mix, source_mix
from tests.helpers import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    prose,
    make_dataframe,
    split_words,
)


def reference_targets(
    sizes: dict, weights: dict, total: float, max_epochs: float
) -> dict:
    """Allocate the total by weight, capping sources at max_epochs and redistributing until none exceeds its cap."""
    capped = {source: 0.0 for source in sizes if not weights.get(source)}
    while True:
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: (total - sum(capped.values())) * weights[s] / uncapped_weight
            for s in sizes
            if s not in capped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in targets
            if targets[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def assert_plan_matches_budgets(
    plan: list, weights: dict | None = None, share: float = 1.5, max_epochs: float = 2
):
    sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = weights or {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }

    for source, target in reference_targets(
        sizes, weights, share * sizes.total(), max_epochs
    ).items():
        rows = sorted(
            (row for row in plan if row.source == source),
            key=lambda row: (row.mix_key, -row.taken),
        )
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in rows
        )
        budget = int(rows[0].target + 0.5)
        expected_taken = [0] * len(rows)
        while budget:
            for i, row in enumerate(rows):
                expected_taken[i] += min(row.size, budget)
                budget -= min(row.size, budget)
        assert [row.taken for row in rows] == expected_taken


def test_plan_matches_reference_on_sample_documents(spark, given_dir):
    plan = source_mix(spark, given_dir).collect()
    sizes = [
        (row["doc_id"], len(split_words(row["text"])))
        for row in read_table_rows(given_dir, "documents")
    ]
    assert sort_rows(row[:2] for row in plan) == sort_rows(sizes)
    assert_plan_matches_budgets(plan)


@pytest.fixture(scope="module")
def rows():
    sources = ["hot", "hot", "hot", "Z", "é", None, "", "a"]
    regular_rows = [
        (100 + n, prose(n, 20 * (n % 50)), sources[n % 8]) for n in range(200)
    ]
    return [*EDGE_CASE_ROWS, (50, None, "wordless"), *regular_rows]


def test_plan_handles_edge_cases_and_is_independent_of_partitioning(spark, rows):
    plan = plan_mix(make_dataframe(spark, rows)).collect()
    assert len(plan) == len(rows)
    assert_plan_matches_budgets(plan)
    assert sort_rows(
        plan_mix(make_dataframe(spark, rows[::-1]).repartition(3)).collect()
    ) == sort_rows(plan)


def test_mixed_documents_match_planned_word_counts(spark, rows):
    documents_df = make_dataframe(spark, rows)
    weights = {"hot": 1, "a": 6, None: 0.5, "b": 2.5}
    plan_df = plan_mix(documents_df, weights, total_share=0.9, max_epochs=3.5, seed=7)
    plan = plan_df.collect()
    assert_plan_matches_budgets(plan, weights, share=0.9, max_epochs=3.5)

    mixed_df = apply_mix(documents_df, plan_df, seed=7)

    assert mixed_df.columns == documents_df.columns
    word_count_diffs = Counter()
    text_by_id = {row[0]: row[1] for row in rows}
    for row in mixed_df.collect():
        assert text_by_id[row.doc_id].startswith(row.text)
        word_count_diffs[row.doc_id] += len(split_words(row.text))
    for row in plan:
        word_count_diffs[row.doc_id] -= row.taken
    assert not any(word_count_diffs.values())


@pytest.mark.parametrize("wordless", [[], [(1, None, None), (2, " ", "a")]])
def test_empty_or_blank_input_produces_empty_mix(spark, wordless):
    plan_df = plan_mix(make_dataframe(spark, wordless))
    assert [(row.target, row.taken) for row in plan_df.collect()] == [(0.0, 0)] * len(
        wordless
    )
    assert apply_mix(make_dataframe(spark, wordless), plan_df).collect() == []


@pytest.mark.usefixtures("tiny_sizes")
class TestWithoutBroadcasts:
    def test_budget_cutoff_within_duplicate_rows(self, spark):
        """Five identical four-word rows get a 30-word budget: seven full copies and one truncated to half."""
        documents_df = make_dataframe(
            spark, [(None, "one two\nthree four", None)] * 5 + [(1, " ", None)]
        )
        mixed_rows = apply_mix(documents_df, plan_mix(documents_df)).collect()
        assert Counter(row.text for row in mixed_rows) == {
            "one two\nthree four": 7,
            "one two": 1,
        }
