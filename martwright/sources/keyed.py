"""Merge-on-read keyed tables that accept batches of inserts, updates and deletes, and write only changed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.joins import join_dimension
from martwright.sources.scratch import materialize, materialize_measured
from martwright.sources.tables import (
    BATCH_COLUMN,
    append_batch,
    create_partitioned_if_absent,
    publish_view,
    quote_identifier,
    quote_name,
    read_table,
)

# Maximum number of 8-byte key hashes to broadcast. Larger batches use a shuffle join.
BROADCAST_HASHES = 4_000_000
# Maximum number of change batches that readers must merge before compaction is triggered.
MOST_BATCHES = 24

# Batch IDs that are multiples of this value are full snapshots; all others are change batches.
_SNAPSHOT_STEP = 10**9


@dataclass(frozen=True)
class AffectedKeys:
    """Hashes of the keys that a batch may change. Valid for any table with the same key columns."""

    key_hashes: DataFrame
    size: int

    def __or__(self, other: AffectedKeys) -> AffectedKeys:
        return AffectedKeys(
            self.key_hashes.union(other.key_hashes), self.size + other.size
        )


@dataclass(frozen=True)
class KeyedTable:
    """A table of distinct rows, exposed through the catalog view ``name``.

    The view is backed by the Parquet table ``<name>_log``, which has one snapshot partition and one partition of
    inserts and deletes per later batch. Each batch is committed atomically in one catalog update, so an
    interruption never leaves a partial write. Replaying a batch is a no-op.
    """

    spark: SparkSession
    name: str
    keys: Sequence[str]
    columns: Sequence[str]

    @classmethod
    def open(cls, name: str, template_df: DataFrame, keys: Sequence[str]) -> KeyedTable:
        """Open the table, creating it empty with the schema of ``template_df`` if it does not exist."""
        table = cls(
            template_df.sparkSession, name, tuple(keys), tuple(template_df.columns)
        )
        create_partitioned_if_absent(
            _with_present_flag(template_df, True), table.log, BATCH_COLUMN
        )
        if not table._batches():
            table._publish(0)
        return table

    @property
    def log(self) -> str:
        return f"{self.name}_log"

    def read(self, affected_keys: AffectedKeys | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``affected_keys``."""
        latest_batch_id = max(self._batches(), default=0)
        log = read_table(self.spark, self.log).filter(
            F.col(BATCH_COLUMN) <= latest_batch_id
        )
        if affected_keys is not None:
            hashes = (
                F.broadcast(affected_keys.key_hashes)
                if affected_keys.size <= BROADCAST_HASHES
                else affected_keys.key_hashes
            )
            log = join_dimension(
                log.withColumn("_key_hash", F.xxhash64(*self.keys)),
                hashes,
                "_key_hash",
                "left_semi",
            )
        return self.spark.sql(
            self._present_rows(
                "{log}", latest_batch_id - latest_batch_id % _SNAPSHOT_STEP
            ),
            log=log,
        )

    def footprint(self, rows: DataFrame) -> tuple[DataFrame, AffectedKeys]:
        """Materialize ``rows`` and return them with their affected keys."""
        materialized, row_count = materialize_measured(rows, F.count("*"))
        return materialized, AffectedKeys(
            materialized.select(F.xxhash64(*self.keys).alias("_key_hash")), row_count
        )

    def merge(
        self, batch: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> AffectedKeys:
        """Upsert a batch and return the affected keys.

        ``resolve`` reduces its input to the rows that the table should store for those keys. If it is
        idempotent, associative and commutative, batches can be replayed or arrive out of order.

        The batch must have the table's columns. The batch and the table are each read once and resolved together.
        """
        rows, batch_keys = self.footprint(batch.select(*self.columns))
        affected_keys = AffectedKeys(batch_keys.key_hashes.distinct(), batch_keys.size)
        if not self._batches():
            self.replace(affected_keys, resolve(rows))
        elif affected_keys.size:
            current_rows = materialize(self.read(affected_keys))
            self._write_changes(current_rows, resolve(current_rows.unionByName(rows)))
        return affected_keys

    def replace(self, affected_keys: AffectedKeys, rows: DataFrame) -> None:
        """Replace all rows for ``affected_keys`` with ``rows``, which must be distinct and limited to those keys."""
        if not affected_keys.size:
            return
        if self._batches():
            self._write_changes(self.read(affected_keys), rows)
        else:
            append_batch(
                _with_present_flag(rows.select(*self.columns), True), self.log, 0
            )

    def _write_changes(self, current_rows: DataFrame, desired_rows: DataFrame) -> None:
        """Diff ``current_rows`` against ``desired_rows`` and append the inserts and deletes as a new batch."""
        batch_ids = self._batches()
        grouped = (
            _with_present_flag(desired_rows.select(*self.columns), True)
            .union(_with_present_flag(current_rows, False))
            .groupBy(*self.columns)
        )
        diff = grouped.agg(
            F.when(F.count("*") == 1, F.first("_present")).alias("_present")
        )
        changes, change_count = materialize_measured(
            diff.filter("_present IS NOT NULL"), F.count("*")
        )
        if change_count:
            append_batch(changes, self.log, batch_ids[-1] + 1)
            if len(batch_ids) > MOST_BATCHES:
                self.compact()

    def compact(self) -> None:
        """Compact the change batches into one, or into a new snapshot once they reach half the snapshot's row count.

        This amortizes the cost of a snapshot over the preceding changes. Readers see the same rows at every step.
        """
        batch_ids = self._batches()
        if len(batch_ids) < 2:
            return
        snapshot_id = batch_ids[-1] - batch_ids[-1] % _SNAPSHOT_STEP
        log = read_table(self.spark, self.log)
        changes = log.filter(F.col(BATCH_COLUMN) > snapshot_id)
        if (
            2 * changes.count()
            >= log.filter(F.col(BATCH_COLUMN) == snapshot_id).count()
        ):
            snapshot_id += _SNAPSHOT_STEP
            append_batch(_with_present_flag(self.read(), True), self.log, snapshot_id)
        else:
            latest_changes = changes.groupBy(*self.columns).agg(
                F.max_by("_present", BATCH_COLUMN).alias("_present")
            )
            append_batch(latest_changes, self.log, batch_ids[-1] + 1)
        self._publish(snapshot_id)
        # Drop the oldest partitions first, so a tombstone is never removed before the row it deletes.
        for batch_id in batch_ids:
            if batch_id != snapshot_id:
                self.spark.sql(
                    f"ALTER TABLE {quote_name(self.log)} DROP PARTITION ({BATCH_COLUMN} = {batch_id})"
                )

    def _present_rows(self, log: str, snapshot_id: int) -> str:
        """Build SQL for the current rows: unchanged snapshot rows plus rows whose latest change is an insert."""
        columns = [quote_identifier(name) for name in self.columns]
        column_list = ", ".join(columns)
        join_condition = " AND ".join(
            f"kept.{name} <=> named.{name}" for name in columns
        )
        return f"""
            SELECT {column_list} FROM (SELECT * FROM {log} WHERE {BATCH_COLUMN} = {snapshot_id}) AS kept
            ANTI JOIN (SELECT * FROM {log} WHERE {BATCH_COLUMN} > {snapshot_id}) AS named ON {join_condition}
            UNION ALL
            SELECT {column_list} FROM {log} WHERE {BATCH_COLUMN} > {snapshot_id}
            GROUP BY {column_list} HAVING max_by(_present, {BATCH_COLUMN})
        """

    def _publish(self, snapshot_id: int) -> None:
        publish_view(
            self.spark, self._present_rows(quote_name(self.log), snapshot_id), self.name
        )

    def _batches(self) -> list[int]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {quote_name(self.log)}").collect()
        return sorted(
            int(row.partition.removeprefix(f"{BATCH_COLUMN}=")) for row in partitions
        )


def _with_present_flag(rows: DataFrame, is_present: bool) -> DataFrame:
    return rows.withColumn("_present", F.lit(is_present))
