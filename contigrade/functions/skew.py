"""Skew-resistant running aggregates, row numbering and lookup joins.

One genome, chromosome or species can account for a third of all rows. A window or join on that key alone
would send them all to one task, so these algorithms split each key's rows into blocks or salt them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from contigrade.functions.bloom import bloom_capacity, split_by_bloom_filter
from contigrade.scratch import checkpoint_dataframe, checkpoint_with_metrics

# Block sizes, in lines for files and base pairs for sequences.
BLOCK_LINES = 8192
BLOCK_BP = 100_000
# Target number of rows per key in each task of a lookup join.
LOOKUP_ROWS = 100_000
# Maximum number of salts per key, and of salted keys per join.
SALTS = 2048
HOT_KEYS = 10_000
# Lookup tables larger than this are never broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str | Column],
    values: dict[str, Column],
    aggregate: Callable[[str], Column] = F.sum,
    include_own: bool = True,
) -> DataFrame:
    """Add a running sum (or maximum) of each of ``values``, partitioned by ``keys``.

    ``block`` must be non-decreasing in ``order``. The window over the whole key processes only one aggregate
    per block. The aggregate of all preceding blocks is then prepended to each block as an offset row.
    ``rows`` is read twice, so checkpoint it first if it is expensive or nondeterministic.
    """
    rows = rows.withColumns({"_block": block, **values})
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        rows.groupBy(*keys, "_block")
        .agg(*[aggregate(name).alias(name) for name in values])
        .withColumns({name: aggregate(name).over(preceding_blocks) for name in values})
        .withColumn("_carried", lit(True))
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(col("_carried").asc_nulls_last(), *order)
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_own else -1
        )
    )
    return (
        rows.unionByName(block_offsets, allowMissingColumns=True)
        .withColumns({name: aggregate(name).over(running_window) for name in values})
        .filter(col("_carried").isNull())
        .drop("_block", "_carried")
    )


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each key. ``order`` can be any sort order, but should have no ties.

    Range partitioning produces balanced blocks. Its boundaries are sampled, so the checkpoint fixes
    them before the rows in each block are counted.
    """
    ranged = checkpoint_dataframe(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    return running_aggregate(
        ranged, keys, col("_range"), order, {output_col: lit(1)}
    ).drop("_range")


def salted_join(
    rows: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str | Column,
    rows_per_salt: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` with ``right`` (inner or any left join), salting keys with more than ``rows_per_salt`` rows.

    A first pass counts rows per key. Rows with a hot key are then salted by a hash of ``salt_by``, and their
    matches in ``right`` are replicated for each salt, so no match is lost and other keys add no overhead. Adaptive
    query execution cannot handle the skew when ``right`` comes from an aggregation, or when only the output is large.
    """
    keys = list(keys)
    # The limit caps the broadcast size. Any key beyond it has a tiny share of the rows and is joined unsalted.
    hot_keys = checkpoint_dataframe(
        rows.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(col("_salts").desc())
        .limit(HOT_KEYS)
    )
    if hot_keys.isEmpty():
        return rows.join(right.hint("merge"), keys, how)

    num_salts = least(coalesce("_salts", lit(1)), lit(SALTS))
    # Null keys never match, even in the join with hot_keys, so their rows can take any salt.
    row_salts = when(array_contains(array(*map(isnull, keys)), True), SALTS).otherwise(
        num_salts
    )
    salted = rows.join(broadcast(hot_keys), keys, "left").withColumn(
        "_salt", pmod(xxhash64(salt_by), row_salts)
    )
    replicated = right.join(broadcast(hot_keys), keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    # An explicit partition count stops Spark from coalescing partitions with small inputs but large outputs.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        salted.repartition(num_partitions, *keys, "_salt")
        .join(replicated.hint("merge"), [*keys, "_salt"], how)
        .drop("_salts", "_salt")
    )


def estimate_row_bytes(*columns: str) -> Column:
    """Estimate the size in bytes of a row's ``columns``, for checking against the broadcast limit."""
    return octet_length(to_json(struct(*columns)))


def salted_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str | Column,
    how: str = "inner",
    at_most_bytes: int | None = None,
    skip_bloom_filter: bool = False,
) -> DataFrame:
    """Join ``rows``, which has many rows per key, with a ``lookup`` table that has few.

    Lookup tables grow with the data, so ``lookup`` is measured as it is materialized. If it is small, it is
    broadcast and ``rows`` is not shuffled. Otherwise, a Bloom filter on its keys selects the candidate rows
    for a :func:`salted_join`. The filter is skipped if the key count exceeds its capacity.
    Set ``skip_bloom_filter`` when most rows match, since the filter would only add another pass over ``rows``.

    If ``lookup`` is a subset of a stored table whose total :func:`estimate_row_bytes` is known, pass that total as
    ``at_most_bytes``. When this upper bound is within the broadcast limit, the subset is not measured again.
    """
    if at_most_bytes is not None and at_most_bytes <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    total_bytes = zeroifnull(F.sum(estimate_row_bytes(*lookup.columns)))
    lookup, metrics = checkpoint_with_metrics(
        lookup, bytes=total_bytes, keys=count("*")
    )
    if metrics["bytes"] <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(lookup), list(keys), how)
    if skip_bloom_filter or metrics["keys"] > bloom_capacity():
        return salted_join(rows, lookup, keys, salt_by, LOOKUP_ROWS, how)

    candidates, unmatched = split_by_bloom_filter(rows, lookup, keys)
    if how == "left_anti":
        # Spark would push a plain anti join down below the Bloom filter.
        flagged_keys = lookup.select(*keys, lit(True).alias("_found"))
        joined = salted_join(
            candidates, flagged_keys, keys, salt_by, LOOKUP_ROWS, "left"
        )
        return (
            joined.filter(col("_found").isNull()).drop("_found").unionByName(unmatched)
        )
    joined = salted_join(candidates, lookup, keys, salt_by, LOOKUP_ROWS, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, salt_by: str | Column, at_most_bytes: int
) -> DataFrame:
    """Semi-join ``rows`` with ``keys_df``, which may contain duplicates. See :func:`salted_lookup` for arguments."""
    if at_most_bytes <= BROADCAST_LIMIT_BYTES:
        return rows.join(broadcast(keys_df), keys_df.columns, "left_semi")
    return salted_lookup(rows, keys_df.distinct(), keys_df.columns, salt_by)
