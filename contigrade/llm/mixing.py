"""Mix the sources of a corpus according to target weights, with exact word budgets.

Each document gets a pseudorandom hash key. Within each source, documents are sampled in key order until the
source's word budget is reached, repeating for as many epochs as needed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    row_number,
    sequence,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from contigrade.functions.skew import salted_lookup
from contigrade.scratch import checkpoint_dataframe

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"


def plan_mix(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many words of each document (``doc_id``, ``source``, ``text``) to include in the mix.

    The total budget is ``total_share`` times the corpus word count, allocated to sources by weight. Each source is
    capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others. ``weights`` is either a mapping
    from source to weight (0 for missing sources) or a sequence that is cycled over the sources in name order.

    Returns one row per input row: ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the
    words ``taken`` across all epochs, ``source`` and ``mix_key``. Within a source, ``taken`` sums to the rounded
    target, so at most one document is truncated. The result is deterministic for a given ``seed``.

    A null source is treated as a separate source and sorts last. Null and empty texts have size 0 and are never
    sampled. Null IDs and duplicate rows are sampled like any other row, and other columns are ignored. Only duplicate
    rows tie in the sort order, so it doesn't matter which is truncated. A very long text only has its words counted,
    and empty input returns no rows.
    """
    ranges_per_source = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Keys are uniformly distributed, so equal-width ranges are balanced without sampling, even with skewed sources.
    doc_sizes = checkpoint_dataframe(
        documents.select(
            "doc_id",
            # Wrap the source in a struct to make the joins below null-safe.
            struct("source").alias("origin"),
            zeroifnull(regexp_count("text", lit(WORD_PATTERN)))
            .cast("long")
            .alias("size"),
            xxhash64(lit(seed), "doc_id", "source", "text").alias("mix_key"),
        )
    ).withColumn("key_range", floor(col("mix_key") / 2.0**64 * ranges_per_source))

    source_window = Window.partitionBy("origin")
    key_ranges = (
        doc_sizes.groupBy("origin", "key_range")
        .agg(F.sum("size").alias("range_size"))
        .withColumn(
            "range_start",
            F.sum("range_size").over(source_window.orderBy("key_range"))
            - col("range_size"),
        )
    )

    source = col("origin.source")
    if isinstance(weights, Mapping):
        weight = coalesce(
            *[when(source.eqNullSafe(name), value) for name, value in weights.items()],
            lit(0),
        )
    else:
        source_idx = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        weight = lit([float(value) for value in weights])[source_idx % len(weights)]

    # Water-filling allocation over one row per source. Sources are exhausted in order of supply per unit of weight.
    # Assuming all earlier sources are exhausted gives each source a candidate level in words per unit of weight, and
    # the actual level is the maximum of these.
    exhaustion_window = Window.orderBy(try_divide("supply", "weight"), "origin")
    global_window = exhaustion_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_supply = F.sum("supply").over(exhaustion_window) - col("supply")
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(exhaustion_window)
        + col("weight")
    )
    remaining_words = (
        F.sum("source_size").over(global_window) * float(total_share) - preceding_supply
    )
    targets = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight.cast("double"))
        .withColumn(
            "supply",
            when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(
                0.0
            ),
        )
        .withColumn("level", zeroifnull(try_divide(remaining_words, remaining_weight)))
        .withColumn(
            "target",
            least("supply", col("weight") * F.max("level").over(global_window)),
        )
        .select("origin", "source_size", "target")
    )

    range_window = Window.partitionBy("origin", "key_range").orderBy(
        "mix_key", "doc_id"
    )
    offset_in_range = F.sum("size").over(
        range_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    word_offset = col("range_start") + zeroifnull(offset_in_range)
    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    full_epochs = ((budget - budget % epoch_size) / epoch_size).cast("long")
    last_epoch_words = least(
        "size", greatest(budget % epoch_size - word_offset, lit(0))
    )
    return doc_sizes.join(
        key_ranges.join(targets, "origin"), ["origin", "key_range"]
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (full_epochs * col("size") + last_epoch_words).alias("taken"),
        source.alias("source"),
        "mix_key",
    )


def apply_mix(documents: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Sample and repeat the rows of ``documents`` according to ``plan``. ``seed`` must match the plan's seed.

    Each source's plan reduces to a number of full epochs and a cutoff in key order for the last, partial epoch.
    Rows are compared with the cutoff within their own partition, so as long as the list of sources is small enough
    to broadcast, only the rows at the cutoffs are shuffled.

    All columns are preserved, and copies keep their ``doc_id``. The copy that exhausts a source's budget is truncated
    after its last sampled word, and its ``n_chars`` is updated if that column exists. Rows without words are dropped.
    """
    source_key = struct("source").alias("origin")
    full_epochs = call_function(
        "div", F.round("target").cast("long"), greatest("source_size", lit(1))
    )
    cutoffs = (
        plan.withColumn("full_epochs", full_epochs)
        .groupBy(
            source_key,
            "full_epochs",
            struct("mix_key", "doc_id").alias("place"),
            "size",
        )
        .agg(F.sum(col("taken") - col("full_epochs") * col("size")).alias("words"))
        .groupBy("origin", "full_epochs")
        .agg(
            F.max(when(col("words") > 0, struct("place", "size", "words"))).alias("cut")
        )
    )
    sort_key = struct(
        xxhash64(lit(seed), "doc_id", "source", "text").alias("mix_key"), "doc_id"
    )
    keyed_docs = documents.select(
        source_key, sort_key.alias("place"), struct("*").alias("row")
    )
    docs_with_cutoff = salted_lookup(keyed_docs, cutoffs, ["origin"], salt_by="place")

    num_copies = col("full_epochs") + when(
        col("place") < col("cut.place"), 1
    ).otherwise(0)
    full_rows = docs_with_cutoff.filter(col("row.text").rlike(WORD_PATTERN)).withColumn(
        "copy", explode(array_repeat(lit(0), num_copies.cast("int")))
    )

    # Duplicate rows share a sort key. At the cutoff, keep one and use it to emit the last-epoch words for all of them.
    doc_size = col("cut.size")
    remaining_words = col("cut.words") - col("copy") * doc_size
    truncated_text = array_join(
        F.slice(split("row.text", WORD_END_PATTERN), 1, remaining_words.cast("int")), ""
    )
    truncated_row = col("row").withField("text", truncated_text)
    if "n_chars" in documents.columns:
        truncated_row = truncated_row.withField(
            "n_chars", length(truncated_text).cast(documents.schema["n_chars"].dataType)
        )
    cutoff_rows = (
        docs_with_cutoff.filter(col("place") == col("cut.place"))
        .dropDuplicates(["origin"])
        .withColumn(
            "copy", explode(sequence(lit(0), ceil(col("cut.words") / doc_size) - 1))
        )
        .select(
            when(remaining_words < doc_size, truncated_row)
            .otherwise(col("row"))
            .alias("row")
        )
    )
    return full_rows.select("row.*").union(cutoff_rows.select("row.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of ``documents`` at 150% of its word count, cycling weights 5, 2, 1, with at most two epochs."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return plan_mix(documents, weights=(5, 2, 1), total_share=1.5, max_epochs=2.0)
