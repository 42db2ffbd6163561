"""A streaming upsert sink on plain Parquet, compacted periodically so its cost doesn't grow with the batch history."""

import re
import threading
import uuid
from collections.abc import Callable, Sequence

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, regexp_extract, struct

from contigrade.sources.files import task_filesystem

# Compact the log into a full snapshot after this many batches.
BATCHES_PER_SNAPSHOT = 16
# Matches a batch or snapshot folder name and captures the ID of the latest batch it contains.
BATCH_FOLDER_PATTERN = r"(?:batch_id=|snapshot-)(\d+)"
# RocksDB keeps state on disk instead of the heap. Changelog checkpointing uploads only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = threading.Lock()


class UpsertLog:
    """A merge-on-read table under ``store_dir`` that upserts the rows of ``stream`` by ``keys``.

    Parquet has no in-place updates, so each batch appends its changed rows. Reads keep the row with the highest
    ``rank`` per key, by default the latest. Batches are periodically compacted into a snapshot, and reads scan only
    the latest snapshot and subsequent batches. Replaying a batch after a crash is idempotent because reads
    deduplicate its rows, and incomplete snapshots are ignored.
    """

    def __init__(
        self,
        stream: DataFrame,
        keys: Sequence[str],
        store_dir: str,
        rank: Column | None = None,
    ):
        self.stream = stream
        self.keys = keys
        self.store_dir = store_dir
        self.rank = col("batch_id") if rank is None else rank
        self._filesystem, self._root = task_filesystem(
            stream.sparkSession, f"{store_dir}/table"
        )

    def _folders(self) -> tuple[list[str], list[str]]:
        """Return the names of the table's active folders and of those superseded by a snapshot."""
        entries = self._filesystem.get_file_info(
            fs.FileSelector(self._root, allow_not_found=True)
        )
        names = [entry.base_name for entry in entries]
        batch_ids = {
            name: int(match[1])
            for name in names
            if (match := re.match(BATCH_FOLDER_PATTERN, name))
        }
        snapshots = sorted(
            (name for name in batch_ids if name.startswith("snapshot")),
            key=batch_ids.get,
            reverse=True,
        )
        success_markers = (
            self._filesystem.get_file_info(f"{self._root}/{name}/_SUCCESS")
            for name in snapshots
        )
        snapshot = next(
            (
                name
                for name, marker in zip(snapshots, success_markers)
                if marker.is_file
            ),
            None,
        )
        deltas = [
            name
            for name in batch_ids
            if name.startswith("batch_id")
            and batch_ids[name] > batch_ids.get(snapshot, -1)
        ]
        active_folders = [snapshot, *deltas] if snapshot else deltas
        return active_folders, sorted(batch_ids.keys() - active_folders)

    def superseded_folders(self) -> list[str]:
        """List the folders that reads no longer need. They can be deleted manually while the stream is stopped."""
        return [f"{self.store_dir}/table/{name}" for name in self._folders()[1]]

    def read(self) -> DataFrame:
        """Return the current table, keeping the highest-ranked row for each key."""
        folders = [f"{self.store_dir}/table/{name}" for name in self._folders()[0]]
        batch_id = regexp_extract(
            "_metadata.file_path", rf"/{BATCH_FOLDER_PATTERN}[^/]*/[^/]*\z", 1
        ).cast("long")
        return (
            self.stream.sparkSession.read.schema(self.stream.schema)
            .parquet(*folders)
            .withColumn("batch_id", batch_id)
            .groupBy(*self.keys)
            .agg(max_by(struct(*self.stream.columns), self.rank).alias("row"))
            .select("row.*")
        )

    def append(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch, compact the log if needed, and return the batch's stored rows."""
        batch_dir = f"{self.store_dir}/table/batch_id={batch_id}"
        batch_df.write.mode("append").parquet(batch_dir)
        if (
            sum(name.startswith("batch_id") for name in self._folders()[0])
            >= BATCHES_PER_SNAPSHOT
        ):
            self.read().write.parquet(
                f"{self.store_dir}/table/snapshot-{batch_id}-{uuid.uuid4().hex[:8]}"
            )
        return batch_df.sparkSession.read.schema(batch_df.schema).parquet(batch_dir)

    def catch_up(
        self, mode: str = "update", on_change: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Process all new input and return the table. The session config can override the default state store."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            stored_df = self.append(batch_df, batch_id)
            if on_change:
                on_change(stored_df)

        conf = self.stream.sparkSession.conf
        writer = (
            self.stream.writeStream.outputMode(mode)
            .foreachBatch(write_batch)
            .trigger(availableNow=True)
        )
        # A streaming query copies the session config on start, so the defaults are set only while it starts.
        with _stream_start_lock:
            defaults = {
                name: value
                for name, value in STATE_STORE_CONFIG.items()
                if conf.get(name, None) is None
            }
            try:
                for name, value in defaults.items():
                    conf.set(name, value)
                query = writer.option(
                    "checkpointLocation", f"{self.store_dir}/checkpoint"
                ).start()
            finally:
                for name in defaults:
                    conf.unset(name)
        query.awaitTermination()
        return self.read()
