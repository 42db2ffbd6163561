"""Table storage for the data folder, with atomic loads that upsert accessions.

A table is either a plain, externally written ``<name>.parquet`` or a *managed* table written by loads. A load only
writes new Parquet files under ``loads/``, then adds one small record to ``commits/`` listing the folders that make up
each table. Readers use the latest commit record, so they never see data from an in-progress or aborted load.

Tables keyed by accession are partitioned by a hash *bucket* of the accession and have a *catalog* of accession
fingerprints. Replacing an accession rewrites only its partition, reading a few accessions scans only their
partitions, and change detection reads no data rows.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    floor,
    format_string,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from contigrade.functions.skew import BLOCK_LINES, salted_lookup
from contigrade.scratch import checkpoint_dataframe, scratch_scope

# Target rows per bucket. The bucket count of a write is a power of two within the bounds below.
ROWS_PER_BUCKET = 20_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 2**16
# Once a table spans this many writes, the smallest ones are compacted into the next write.
MAX_WRITES = 16
# Optional quarantine column for lines that failed to parse. Null for valid rows.
SET_ASIDE = "set_aside"
CATALOG_SCHEMA = (
    "acc string, fingerprint string, rows long, file_path string, size_bytes long, modified_at timestamp_ntz, "
    "first_load int, last_load int, folder string, buckets int"
)


class Partition(NamedTuple):
    """Metadata for one ``bucket`` of a write to ``folder``, with the write's bucket count and the bucket's row count."""

    folder: str
    buckets: int
    bucket: int
    rows: int

    @property
    def path(self) -> str:
        return f"{self.folder}/bucket={self.bucket}"


def assign_bucket(acc: Column, buckets: int | Column = MAX_BUCKETS) -> Column:
    """Return the hash bucket of an accession.

    Buckets are hash ranges, so rows sorted at ``MAX_BUCKETS`` granularity stay clustered for any bucket count.
    """
    return floor(pmod(xxhash64(acc), lit(MAX_BUCKETS)) * buckets / MAX_BUCKETS).cast(
        "int"
    )


def compute_salt(rows: DataFrame) -> Column:
    """Return the salt for skewed accessions. Adjacent lines share a salt, so they can still be merged into runs."""
    return (
        floor(col("line_no") / BLOCK_LINES)
        if "line_no" in rows.columns
        else struct(*rows.columns)
    )


def compute_fingerprint(row_hash: Column) -> Column:
    """Aggregate row hashes into an order-independent fingerprint."""
    return concat_ws(
        "-",
        F.count(row_hash),
        F.hex(bit_xor(row_hash)),
        F.hex(F.sum(shiftright(row_hash, 36))),
    )


def _summarize_accessions(rows: DataFrame) -> DataFrame:
    """Return the ``fingerprint`` and row count (``rows``) of each ``acc``."""
    fingerprint = compute_fingerprint(xxhash64(*rows.columns)).alias("fingerprint")
    return rows.groupBy("acc").agg(fingerprint, F.count("*").alias("rows"))


class DataFolder:
    """A snapshot of a data folder's tables as of load ``load_no``, which defaults to the latest."""

    def __init__(self, spark: SparkSession, path: str, load_no: int | None = None):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._filesystem = self._at("commits").getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.load_no = self._last_load_no() if load_no is None else load_no
        self._loaded = {}
        if self.load_no:
            stream = self._filesystem.open(self._record(self.load_no))
            try:
                self._loaded = json.loads(stream.readAllBytes())
            finally:
                stream.close()

    def _at(self, relative_path: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{relative_path}")

    def _record(self, load_no: int) -> JavaObject:
        return self._at(f"commits/{load_no:06}.json")

    def _last_load_no(self) -> int:
        """Find the latest load number by exponential search. Relies on loads being numbered without gaps."""
        latest, step = 0, 1
        while step:
            if self._filesystem.exists(self._record(latest + step)):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        return latest

    def _names_in(self, folder: str) -> list[str]:
        if not self._filesystem.exists(self._at(folder)):
            return []
        return [
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._at(folder))
        ]

    def _parquet(self, schema: str, *folders: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        )

    def _partitions(self, name: str) -> list[Partition]:
        return [
            Partition(*entry)
            for entry in self._loaded.get(name, {}).get("partitions", ())
        ]

    def _stored_rows(
        self, name: str, buckets: Collection[int] | None = None
    ) -> DataFrame:
        if name not in self._loaded:
            return self.spark.read.parquet(f"{self.path}/{name}.parquet")
        if not self.has_catalog(name):
            return self._parquet(
                self._loaded[name]["schema"], self._loaded[name]["folder"]
            )
        partitions = self._partitions(name)
        if buckets is not None:
            bucket_counts = {partition.buckets for partition in partitions}
            selected = {
                (count, bucket * count // MAX_BUCKETS)
                for count in bucket_counts
                for bucket in buckets
            }
            partitions = [
                partition
                for partition in partitions
                if (partition.buckets, partition.bucket) in selected
            ]
        return self._parquet(
            self._loaded[name]["schema"], *[partition.path for partition in partitions]
        )

    @property
    def tables(self) -> set[str]:
        """The names of all tables, plain or managed."""
        plain_tables = {
            name.removesuffix(".parquet")
            for name in self._names_in("")
            if name.endswith(".parquet")
        }
        return plain_tables | {
            name for name, entry in self._loaded.items() if "schema" in entry
        }

    def has_catalog(self, name: str) -> bool:
        return "catalog" in self._loaded.get(name, ())

    def buckets_of(self, accessions: DataFrame) -> set[int] | None:
        """Return the finest-grained buckets of ``accessions`` for :meth:`read`, or None if no table is bucketed."""
        if not any(map(self.has_catalog, self._loaded)):
            return None
        return {
            bucket
            for (bucket,) in accessions.select(assign_bucket(col("acc")))
            .distinct()
            .collect()
        }

    def read(self, name: str, buckets: Collection[int] | None = None) -> DataFrame:
        """Read a table's valid rows. Partitions outside ``buckets`` are pruned without being listed."""
        rows = self._stored_rows(name, buckets)
        if name in self._loaded and SET_ASIDE in rows.columns:
            return rows.filter(col(f"{SET_ASIDE}.reason").isNull()).drop(SET_ASIDE)
        return rows

    def quarantine(self, name: str) -> DataFrame:
        """Return a table's quarantined lines: ``acc``, ``file_path``, ``line_text`` and ``reason``."""
        rows = self._stored_rows(name).filter(col(f"{SET_ASIDE}.reason").isNotNull())
        acc = "acc" if "acc" in rows.columns else lit(None).cast("string").alias("acc")
        return rows.select(acc, f"{SET_ASIDE}.*")

    def catalog(self, name: str) -> DataFrame:
        """Return each loaded accession's ``fingerprint``, ``rows``, source file, ``first_load`` and ``last_load``."""
        return self._parquet(
            CATALOG_SCHEMA,
            *([self._loaded[name]["catalog"]] if self.has_catalog(name) else []),
        )

    def changes(self) -> DataFrame:
        """Return this load's changes: ``table_name``, ``acc``, ``change`` (``added`` or ``replaced``) and ``rows``."""
        catalogs = [
            self.catalog(name).withColumn("table_name", lit(name))
            for name in self._loaded or [""]
        ]
        change_type = (
            when(col("first_load") == self.load_no, "added")
            .otherwise("replaced")
            .alias("change")
        )
        changed_entries = reduce(DataFrame.union, catalogs).filter(
            col("last_load") == self.load_no
        )
        return changed_entries.select("table_name", "acc", change_type, "rows")

    def _version(self, name: str) -> str:
        """Return a version string that changes whenever the table does."""
        if name in self._loaded:
            return self._loaded[name].get("catalog") or self._loaded[name]["folder"]
        table_path = self._at(f"{name}.parquet")
        size = self._filesystem.getContentSummary(table_path).getLength()
        return f"{size} bytes at {self._filesystem.getFileStatus(table_path).getModificationTime()}"

    def derived_folder(self, name: str) -> str | None:
        """Return the folder from :meth:`LoadTransaction.derive`, or None if there is none or its source has changed."""
        entry = self._loaded.get(name)
        is_current = entry and entry["version"] == self._version(entry["source"])
        return f"{self.path}/{entry['folder']}" if is_current else None

    def derived_segments(self, name: str) -> list[str]:
        """Return all segment folders of a derived dataset, oldest first, even if its source has changed."""
        entry = self._loaded.get(name, {})
        folders = [*entry["earlier"], entry["folder"]] if "earlier" in entry else []
        return [f"{self.path}/{folder}" for folder in folders]

    def superseded_folders(self) -> list[str]:
        """List the folders referenced only by older snapshots or orphaned by killed loads.

        They are never deleted automatically, since a running job may still read them. They are safe to delete
        once no job or load is running.
        """
        referenced = {
            table.get("catalog") or table["folder"] for table in self._loaded.values()
        }
        referenced.update(
            partition.path
            for name in self._loaded
            for partition in self._partitions(name)
        )
        referenced.update(
            folder
            for entry in self._loaded.values()
            for folder in entry.get("earlier", ())
        )
        parents = {
            path.rsplit("/", depth)[0]
            for path in referenced
            for depth in range(1, path.count("/") + 1)
        }

        def find_unreferenced(folder: str) -> Iterator[str]:
            for path in (
                f"{folder}/{name}"
                for name in self._names_in(folder)
                if not name.startswith("_")
            ):
                if path not in referenced:
                    yield from (
                        find_unreferenced(path)
                        if path in parents
                        else [f"{self.path}/{path}"]
                    )

        return sorted(find_unreferenced("loads"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the latest snapshot of a data folder."""
    return DataFolder(spark, data_dir).read(name)


class LoadTransaction(DataFolder):
    """An in-progress load, yielded by :func:`loading`. Its writes are visible only to itself until committed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.load_no += 1
        self._own_folder = f"loads/{self.load_no:06}-{uuid.uuid4().hex[:12]}"
        self._writes = 0

    def _new_folder(self, name: str) -> str:
        self._writes += 1
        return f"{self._own_folder}/{self._writes}-{name}"

    def replace_table(self, name: str, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        folder = self._new_folder(name)
        rows.write.parquet(f"{self.path}/{folder}")
        self._loaded[name] = {
            "schema": rows.schema.toNullable().toDDL(),
            "folder": folder,
        }

    def derive(self, name: str, source: str, keep: Sequence[str] = ()) -> str:
        """Allocate an output folder for a dataset derived from the table ``source``, such as an index.

        The new segment is appended to those in ``keep`` and replaces all other :meth:`derived_segments`.
        """
        folder = self._new_folder(name)
        retained = [segment.removeprefix(f"{self.path}/") for segment in keep]
        self._loaded[name] = {
            "folder": folder,
            "earlier": retained,
            "source": source,
            "version": self._version(source),
        }
        return f"{self.path}/{folder}"

    def new_or_changed(self, name: str, incoming: DataFrame) -> DataFrame:
        """Return the ``incoming`` accessions that are new to the table or have a different ``fingerprint``."""
        return checkpoint_dataframe(
            incoming.join(self.catalog(name), ["acc", "fingerprint"], "left_anti")
        )

    def replace_accessions(
        self, name: str, rows: DataFrame, accessions: DataFrame
    ) -> None:
        """Replace all stored data for ``accessions`` with ``rows``, leaving other accessions unchanged.

        ``accessions`` has one row per accession: ``acc``, ``fingerprint``, row count (``rows``) and optionally the
        source file. ``rows`` is not repartitioned, so cluster it by :func:`assign_bucket` to avoid many small files.
        """
        if not self.has_catalog(name) and name in self.tables:
            self._add_catalog(name, like=rows)
        catalog, partitions = self.catalog(name), self._partitions(name)
        incoming_counts = (
            accessions.join(catalog.select("acc", "folder", "buckets"), "acc", "left")
            .groupBy("folder", assign_bucket(col("acc"), col("buckets")))
            .agg(F.sum("rows"))
            .collect()
        )
        if not incoming_counts and self.has_catalog(name):
            return

        stale = {(folder, bucket) for folder, bucket, _ in incoming_counts}
        write_sizes = Counter()
        for partition in partitions:
            write_sizes[partition.folder] += partition.rows
        to_compact = (
            dict(write_sizes.most_common()[MAX_WRITES // 2 :])
            if len(write_sizes) >= MAX_WRITES
            else {}
        )
        to_rewrite = {
            part
            for part in partitions
            if part.folder in to_compact or (part.folder, part.bucket) in stale
        }
        row_count = sum(count for *_, count in incoming_counts) + sum(
            partition.rows for partition in to_rewrite
        )
        buckets = min(
            max(2 ** (row_count // ROWS_PER_BUCKET).bit_length(), MIN_BUCKETS),
            MAX_BUCKETS,
        )

        schema, folder, catalog_folder = rows.schema.toNullable().toDDL(), *map(
            self._new_folder, [name, "catalog"]
        )
        if to_rewrite:
            existing = self._parquet(
                schema, *[partition.path for partition in to_rewrite]
            )
            unchanged = salted_lookup(
                existing,
                accessions.select("acc"),
                ["acc"],
                compute_salt(existing),
                how="left_anti",
            )
            rows = rows.unionByName(unchanged)
        sort_keys = [
            column
            for column in ("bucket", "acc", "line_no")
            if column in ("bucket", *rows.columns)
        ]
        (
            rows.withColumn("bucket", assign_bucket(col("acc"), buckets))
            .sortWithinPartitions(*sort_keys)
            .write.parquet(
                f"{self.path}/{folder}", partitionBy="bucket", compression="zstd"
            )
        )

        entries = (
            accessions.join(catalog.select("acc", "first_load"), "acc", "left")
            .withColumn("last_load", lit(self.load_no))
            .withColumn("first_load", coalesce("first_load", "last_load"))
            .unionByName(
                catalog.join(accessions, "acc", "left_anti"), allowMissingColumns=True
            )
        )
        entry_bucket = assign_bucket(col("acc"), col("buckets"))
        entry_path = format_string("%s/bucket=%d", "folder", entry_bucket)
        has_moved = col("folder").isNull() | entry_path.isin(
            [partition.path for partition in to_rewrite]
        )
        location = {"folder": folder, "buckets": buckets}
        new_catalog = entries.withColumns(
            {k: when(has_moved, v).otherwise(col(k)) for k, v in location.items()}
        )
        new_catalog.select(*catalog.columns).hint("rebalance").write.parquet(
            f"{self.path}/{catalog_folder}"
        )

        nonempty_entries = self._parquet(CATALOG_SCHEMA, catalog_folder).filter(
            col("rows") > 0
        )
        partitions = sorted(
            nonempty_entries.groupBy("folder", "buckets", entry_bucket)
            .agg(F.sum("rows"))
            .collect()
        )
        self._loaded[name] = {
            "schema": schema,
            "catalog": catalog_folder,
            "partitions": partitions,
        }

    def update_accessions(self, name: str, rows: DataFrame) -> None:
        """Upsert the accessions that are new or whose ``rows`` have changed since this method last stored them.

        Use this when the source is an existing table rather than raw files. ``rows`` is read twice.
        """
        changed_accessions = self.new_or_changed(name, _summarize_accessions(rows))
        updates = salted_lookup(
            rows, changed_accessions.select("acc"), ["acc"], compute_salt(rows)
        )
        sort_keys = [col("acc"), *[col("line_no")] * ("line_no" in rows.columns)]
        self.replace_accessions(
            name,
            updates.repartitionByRange(assign_bucket(col("acc")), *sort_keys),
            changed_accessions,
        )

    def _add_catalog(self, name: str, like: DataFrame) -> None:
        """Migrate a plain table's accessions into the managed table that is about to shadow it."""
        rows = (
            like.limit(0)
            .unionByName(self._stored_rows(name), allowMissingColumns=True)
            .select(*like.columns)
        )
        accessions = checkpoint_dataframe(_summarize_accessions(rows))
        self.replace_table(name, self.catalog(name))
        self._loaded[name] = {
            "catalog": self._loaded[name]["folder"],
            "schema": rows.schema.toNullable().toDDL(),
        }
        self.replace_accessions(name, rows, accessions)

    def _commit(self) -> None:
        staging_path = self._at(f"{self._own_folder}/commit")
        commit_path = self._record(self.load_no)
        stream = self._filesystem.create(staging_path)
        try:
            stream.write(json.dumps(self._loaded).encode())
        finally:
            stream.close()
        self._filesystem.mkdirs(commit_path.getParent())
        if self._filesystem.exists(commit_path) or not self._filesystem.rename(
            staging_path, commit_path
        ):
            self._abandon()
            raise FileExistsError(
                f"Another load of {self.path} has finished meanwhile. Load again."
            )

    def _abandon(self) -> None:
        self._filesystem.delete(self._at(self._own_folder), True)


@contextmanager
def loading(spark: SparkSession, data_dir: str) -> Iterator[LoadTransaction]:
    """Open a load transaction that commits on exit, or rolls back by deleting its files on error.

    If two loads run concurrently, the second to commit fails. Scratch data created during the load is always freed.
    """
    transaction = LoadTransaction(spark, data_dir)
    try:
        with scratch_scope(spark):
            yield transaction
    except BaseException:
        transaction._abandon()
        raise
    transaction._commit()
