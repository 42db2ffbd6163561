"""End-to-end tests for the corpus pipeline that check each stage's output. All documents are synthetic."""

import hashlib

import corpus_pipeline
from contigrade.sources.store import DataFolder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    prose,
    make_dataframe,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_each_stage_produces_expected_output(spark, tmp_path):
    high_quality = [(100 + n, prose(n, 200), "abc"[n % 3]) for n in range(1, 46)]
    low_quality = [
        (200 + n, prose(n, 200).upper().replace(" ", "!! "), "a") for n in range(60, 80)
    ]
    exact_duplicate = (300, high_quality[0][1].replace(" ", "  "), "b")
    near_duplicate = (301, high_quality[1][1] + " one more", "c")
    documents_df = make_dataframe(
        spark,
        [
            *high_quality,
            *low_quality,
            exact_duplicate,
            near_duplicate,
            high_quality[2],
            *EDGE_CASE_ROWS,
        ],
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(row[0], 1) for row in high_quality[:30]] + [
        (row[0], 0) for row in low_quality[:12]
    ]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    encoded_rows = corpus_pipeline.run(
        spark, str(tmp_path), f"{tmp_path}/stages"
    ).collect()

    stage_store = DataFolder(spark, f"{tmp_path}/stages")
    *stage_outputs, mixed_rows = [
        stage_store.read(name).toArrow().to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(rows[0]) == documents_df.columns for rows in (*stage_outputs, mixed_rows)
    )
    high_quality_ids = [row[0] for row in high_quality]
    assert [
        sorted(row["doc_id"] for row in rows if (row["doc_id"] or 0) > 100)
        for rows in stage_outputs
    ] == [
        sorted([*high_quality_ids, 103, 300, 301]),
        [*high_quality_ids, 301],
        high_quality_ids,
    ]
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in rows)
        for rows in (stage_outputs[-1], mixed_rows)
    )
    assert abs(words_after - 1.5 * words_before) <= 2
    assert all(
        row.ids_sha256 == hashlib.sha256(row.ids).hexdigest() for row in encoded_rows
    )
    assert sort_rows(
        (row.doc_id, row.decoded_sha256) for row in encoded_rows
    ) == sort_rows(
        (
            row["doc_id"],
            hashlib.sha256(row["text"].replace("▁", " ").encode()).hexdigest(),
        )
        for row in mixed_rows
    )


def test_deduplicates_very_long_documents(spark):
    long_text = prose(0, 30_000)
    documents_df = make_dataframe(
        spark,
        [(1, long_text), (2, long_text.replace(" ", "  ")), (3, f"{long_text} more")],
    )
    deduplicated_df = corpus_pipeline.remove_exact_copies(spark, documents_df, "")
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]
    assert [
        row.text
        for row in corpus_pipeline.remove_near_copies(
            spark, deduplicated_df, ""
        ).collect()
    ] == [long_text]


def test_rerun_into_same_folder_with_empty_tables(spark, tmp_path, monkeypatch):
    make_dataframe(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages").collect() == []
    )

    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    for resume, expected_load_no in ((True, 5), (False, 6)):
        assert (
            corpus_pipeline.run(
                spark, str(tmp_path), f"{tmp_path}/stages", resume
            ).collect()
            == []
        )
        assert DataFolder(spark, f"{tmp_path}/stages").load_no == expected_load_no
