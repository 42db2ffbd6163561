"""Pipeline that turns raw documents into a tokenized training mix.

The stages filter out low-quality documents, remove exact and then near duplicates, resample to the target source
weights, and tokenize the result. Each stage writes its output as Parquet for the next one to read, so a lost
executor only forces part of one stage to be recomputed. All stages but the last preserve their input columns.
Every stage processes a very long text unsplit, in a single task, and returns an empty table for empty input.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from contigrade.llm.dedup import drop_exact_duplicates, drop_near_duplicates
from contigrade.llm.mixing import apply_mix, plan_mix
from contigrade.llm.quality import score_quality, train_quality_model
from contigrade.llm.sentence_pieces import encode_pieces
from contigrade.scratch import new_work_dir
from contigrade.sources.store import DataFolder, loading, read_table

MIN_QUALITY_SCORE = 0.3
NEAR_DUPLICATE_THRESHOLD_PCT = 80
SOURCE_WEIGHTS = (5, 2, 1)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the ``labels`` table and drop documents scoring below ``MIN_QUALITY_SCORE``.

    Rows are scored on their text only, with null treated as empty. If there are no labels, all rows are kept.
    """
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (
        score_quality(docs, model)
        .filter(col("score") >= MIN_QUALITY_SCORE)
        .select("document.*")
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the smallest id. Null text counts as empty; rows with a null id are dropped."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Blank texts are kept; rows with a null id are dropped."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_THRESHOLD_PCT)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its budget. Null counts as its own source; blank texts are dropped."""
    return apply_mix(
        docs, plan_mix(docs, SOURCE_WEIGHTS, total_share=1.5, max_epochs=2.0)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning packed token ids, their byte spans, and hashes of the ids and the decoded text.

    A null text is encoded as just the BOS and EOS tokens.
    """
    encoded = encode_pieces(
        docs, f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model", with_decoded=True
    )
    return encoded.select(
        "doc_id",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        "piece_bounds",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing a table named after each to the data folder ``output_dir``.

    Rerunning into the same folder overwrites these tables. With ``resume``, stages whose tables already exist are
    skipped, so an interrupted run can continue. A stage's scratch data is cleaned up as soon as its table is written.
    """
    folder = output_dir or new_work_dir(spark, "corpus")
    completed_stages = DataFolder(spark, folder).tables if resume else set()
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        if name not in completed_stages:
            with loading(spark, folder) as load:
                load.replace_table(name, stage(spark, docs, sf_dir))
        docs = read_table(spark, folder, name)
    return docs
