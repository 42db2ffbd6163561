"""Classify transcripts that have no label from an external tool, using the labelled ones as training data.

Both jobs are naive Bayes classifiers. The model consists only of counts, so a leave-one-assembly-out model
is the global counts minus that assembly's counts. In a single pass, every transcript is scored by a model
that was not trained on its assembly, so the evaluation metrics are computed on held-out data.
"""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exp,
    explode_outer,
    length,
    lit,
    size,
    when,
)

from contigrade.functions.skew import salted_lookup
from contigrade.operators.proteins import (
    splice_coding_sequences,
    reconcile_transcript_calls,
)
from contigrade.scratch import checkpoint_dataframe, new_work_dir
from contigrade.settings import MIN_CODING_SCORE
from contigrade.sources.sequence_index import open_genomes
from contigrade.sources.store import DataFolder, read_table

log = logging.getLogger(__name__)

# Additive smoothing: each token gets this pseudocount at the base rate, so a rare token can't dominate a prediction.
PRIOR_PSEUDOCOUNT = 2.0


def predict_held_out_probabilities(examples: DataFrame) -> DataFrame:
    """Predict each example's ``probability`` of a true label with a model trained on all other accessions.

    ``examples`` has ``acc``, ``transcript_id``, a nullable ``label``, and an array of ``tokens``.
    The probability defaults to 0.5 if the other accessions don't contain both classes.
    """
    examples = checkpoint_dataframe(examples.withColumn("size", size("tokens")))
    label = col("label")

    acc_totals = examples.groupBy("acc").agg(
        count_if(label).alias("true_examples"),
        count_if(~label).alias("false_examples"),
        F.sum(when(label, col("size")).otherwise(0)).alias("true_tokens"),
        F.sum(when(~label, col("size")).otherwise(0)).alias("false_tokens"),
    )
    global_totals = (
        acc_totals.agg(*[F.sum(name).alias(name) for name in acc_totals.columns[1:]])
        .first()
        .asDict()
    )
    train_totals = {
        name: (total or 0) - col(name) for name, total in global_totals.items()
    }
    priors = acc_totals.select(
        "acc",
        (
            F.log(train_totals["true_examples"]) - F.log(train_totals["false_examples"])
        ).alias("prior_log_odds"),
        (
            (train_totals["true_tokens"] + 1)
            / (train_totals["true_tokens"] + train_totals["false_tokens"] + 2)
        ).alias("base_rate"),
    )

    # Count tokens within each row, so a long transcript explodes to at most one row per distinct codon.
    term_frequency = col("times")
    example_token_counts = checkpoint_dataframe(
        examples.withColumn("token", explode_outer(array_distinct("tokens")))
        .withColumn("times", col("size") - size(array_remove("tokens", col("token"))))
        .select("acc", "transcript_id", "label", "token", "times")
    )
    acc_token_counts = checkpoint_dataframe(
        example_token_counts.filter(col("token").isNotNull())
        .groupBy("acc", "token")
        .agg(
            F.sum(when(label, term_frequency).otherwise(0)).alias("own_true"),
            F.sum(when(~label, term_frequency).otherwise(0)).alias("own_false"),
        )
    )
    global_token_counts = acc_token_counts.groupBy("token").agg(
        F.sum("own_true").alias("all_true"), F.sum("own_false").alias("all_false")
    )
    base_rate = col("base_rate")
    true_ratio = (col("all_true") - col("own_true")) / base_rate + PRIOR_PSEUDOCOUNT
    false_ratio = (col("all_false") - col("own_false")) / (
        1 - base_rate
    ) + PRIOR_PSEUDOCOUNT
    # Store weights as fixed-point integers (scaled by 1e9), so their sums don't depend on the order of addition.
    weights = (
        salted_lookup(acc_token_counts, global_token_counts, ["token"], salt_by="acc")
        .join(priors, "acc")
        .select(
            "acc",
            "token",
            (F.log(true_ratio / false_ratio) * 1e9).cast("long").alias("weight"),
        )
    )

    log_likelihood_ratios = (
        salted_lookup(
            example_token_counts,
            weights,
            ["acc", "token"],
            salt_by="transcript_id",
            how="left",
        )
        .groupBy("acc", "transcript_id", "label")
        .agg(
            (coalesce(F.sum(col("weight") * term_frequency), lit(0)) / 1e9).alias(
                "evidence"
            )
        )
    )
    probability = 1 / (1 + exp(-(col("prior_log_odds") + col("evidence"))))
    return salted_lookup(
        log_likelihood_ratios, priors, ["acc"], salt_by="transcript_id"
    ).select(
        "acc",
        "transcript_id",
        "label",
        coalesce(probability, lit(0.5)).alias("probability"),
    )


def evaluate_held_out_predictions(scores: DataFrame) -> DataFrame:
    """Return one row with the label counts, accuracy and ROC AUC of the labelled examples, and log the AUC."""
    labelled = scores.filter(col("label").isNotNull())
    auc = None
    if labelled.select("label").distinct().count() == 2:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
        auc = evaluator.evaluate(
            labelled.withColumn("label", col("label").cast("double"))
        )
    log.info("Area under the ROC curve on held-out accessions: %s", auc)
    return labelled.agg(
        count("*").alias("labelled"),
        count_if("label").alias("labelled_true"),
        avg(((col("probability") >= 0.5) == col("label")).cast("int")).alias(
            "accuracy"
        ),
        lit(auc).cast("double").alias("auc"),
    )


def coding_potential_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a codon usage classifier on transcripts with a coding score, and score every coding transcript.

    Writes the tables ``scores`` and ``quality``.
    """
    output_dir = output_dir or new_work_dir(spark, "coding_potential_model")
    genomes = open_genomes(DataFolder(spark, data_dir))
    gff_lines = read_table(spark, data_dir, "gff_lines")
    reconciled_calls = reconcile_transcript_calls(
        read_table(spark, data_dir, "transcript_calls")
    )

    examples = (
        splice_coding_sequences(genomes, gff_lines)
        .filter(length("coding") >= 3)
        .join(reconciled_calls, ["acc", "transcript_id"], "left")
        .select(
            "acc",
            "transcript_id",
            (col("coding_score") >= MIN_CODING_SCORE).alias("label"),
            col("codons").alias("tokens"),
        )
    )
    predict_held_out_probabilities(examples).write.parquet(f"{output_dir}/scores")
    scores = spark.read.parquet(f"{output_dir}/scores")
    evaluate_held_out_predictions(scores).write.parquet(f"{output_dir}/quality")
    return scores


def transposon_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on protein domains to detect transposons misannotated as genes, and score every transcript with a call.

    Writes the tables ``scores`` and ``quality``.
    """
    output_dir = output_dir or new_work_dir(spark, "transposon_classifier")
    examples = (
        read_table(spark, data_dir, "transcript_calls")
        .withColumn("domain", explode_outer("domains"))
        .groupBy("acc", "transcript_id")
        .agg(
            bool_or("transposon").alias("label"), collect_set("domain").alias("tokens")
        )
    )
    predict_held_out_probabilities(examples).write.parquet(f"{output_dir}/scores")
    scores = spark.read.parquet(f"{output_dir}/scores")
    evaluate_held_out_predictions(scores).write.parquet(f"{output_dir}/quality")
    return scores
