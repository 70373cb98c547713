"""Parquet tables with atomic, idempotent writes that do not require a table format.

A table is a series of numbered batches (``load=<number>``). Each write attempt uses its own directory and
is committed only once Spark writes the ``_SUCCESS`` marker. Nothing is renamed, overwritten or deleted, so
an interrupted job leaves the table unchanged, a replayed batch is skipped, and concurrent readers are
unaffected, even on object stores. Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postloom.storage import files

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(.*/load=(\d+)/attempt=([^/]*)\.[0-9a-f]+)/_SUCCESS"
)


class TableBatch(NamedTuple):
    number: int
    label: str
    folder: str


class BatchTable:
    """An append-only table of numbered batches, optionally partitioned by some of its columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)

    def loads(self, batch_id: int | None = None) -> list[TableBatch]:
        """List the committed batches in ascending order, optionally filtered to ``batch_id``."""
        batches_by_id = {}
        for marker in files.glob(
            self.spark,
            f"{self.path}/load={'*' if batch_id is None else batch_id}/*/_SUCCESS",
        ):
            batch_dir, id_str, label = _SUCCESS_MARKER_PATTERN.fullmatch(
                marker
            ).groups()
            batches_by_id.setdefault(
                int(id_str), TableBatch(int(id_str), label, batch_dir)
            )
        return sorted(batches_by_id.values())

    def loads_before(self, batch_id: int) -> Iterator[TableBatch]:
        """Lazily yield the committed batches before ``batch_id``, newest first, without listing the full history."""
        for earlier_id in reversed(range(batch_id)):
            yield from self.loads(earlier_id)

    def next_number(self) -> int:
        return max((batch.number for batch in self.loads()), default=-1) + 1

    def commit(self, batch_id: int, df: DataFrame, label: str = "rows") -> bool:
        """Write ``df`` as a batch. If that batch is already committed, do nothing and return False."""
        if self.loads(batch_id):
            return False
        df = df.select(*self.schema.names)
        if self.partition_by:
            # Rebalance to avoid small files, while letting AQE split large partitions.
            df = df.hint("rebalance", *self.partition_by)
        attempt_dir = f"{self.path}/load={batch_id}/attempt={label}.{uuid.uuid4().hex}"
        df.write.partitionBy(*self.partition_by).parquet(attempt_dir)
        return True

    def read(self, batches: Iterable[TableBatch] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self._read_folders(
            [batch.folder for batch in (self.loads() if batches is None else batches)]
        )

    def read_load(self, batch_id: int) -> DataFrame:
        """Read one batch, or return an empty DataFrame if it has not been committed."""
        return self.read(self.loads(batch_id))

    def read_latest(self) -> DataFrame:
        """Read the latest batch, for tables in which each batch is a full snapshot."""
        return self.read(self.loads()[-1:])

    def read_latest_partitions(self) -> DataFrame:
        """Read the latest version of each partition, for tables with dynamic partition overwrite semantics."""
        batch_id_by_dir = {batch.folder: batch.number for batch in self.loads()}
        latest: dict[str, tuple[int, str]] = {}
        for partition_dir in files.glob(
            self.spark, f"{self.path}/*/*/{self.partition_by[0]}=*"
        ):
            batch_dir, partition = partition_dir.rsplit("/", 1)
            if batch_dir in batch_id_by_dir:
                latest[partition] = max(
                    latest.get(partition, (-1, "")),
                    (batch_id_by_dir[batch_dir], partition_dir),
                )
        return self._read_folders(
            [partition_dir for _, partition_dir in latest.values()]
        )

    def _read_folders(self, paths: list[str]) -> DataFrame:
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in self.schema
            )
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)


class KeyedTable:
    """A merge-on-read table with one row per key and LSM-style tiered compaction.

    An upsert writes only the incoming rows, regardless of table size. Every ``fan_in``-th upsert also compacts
    the batches since the previous compaction, and likewise at each higher tier, so write and read amplification
    are both logarithmic. A batch's label is the ID of the earliest batch that it covers.
    ``merge`` reduces multiple versions of a key to one row; its result must not depend on how they are grouped.
    """

    def __init__(
        self,
        log: BatchTable,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ):
        self.log = log
        self.key = list(key)
        self.merge = merge
        self.fan_in = fan_in

    def upsert(self, updates: DataFrame, batch_id: int | None = None) -> None:
        """Merge updates into the table. Streaming jobs pass their batch ID so that replayed batches are skipped."""
        batch_id = self.log.next_number() if batch_id is None else batch_id
        span = 1
        while (batch_id + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        to_compact = list(
            takewhile(
                lambda batch: int(batch.label) > batch_id - span,
                self.current_loads(batch_id),
            )
        )
        self.log.commit(
            batch_id,
            self._apply(to_compact, updates),
            to_compact[-1].label if to_compact else str(batch_id),
        )

    def compact(self) -> None:
        """Compact all active batches into one, so that reads are a plain scan with no merge."""
        batches = list(self.current_loads())
        if len(batches) > 1:
            self.log.commit(batches[0].number + 1, self.read(), batches[-1].label)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the batch ID given in ``before``."""
        batches = list(self.current_loads(before))
        return (
            self._apply(batches[1:], self.log.read(batches[:1]))
            if len(batches) > 1
            else self.log.read(batches)
        )

    def current_loads(self, before: int | None = None) -> Iterator[TableBatch]:
        """Yield the active batches, newest first, skipping those superseded by compaction."""
        before = self.log.next_number() if before is None else before
        while batch := next(self.log.loads_before(before), None):
            yield batch
            before = int(batch.label)

    def _apply(self, batches: list[TableBatch], updates: DataFrame) -> DataFrame:
        """Merge updates with the given batches. Unchanged keys in the oldest (largest) batch bypass the merge."""
        changes = updates.select(*self.log.schema.names)
        if not batches:
            return self.merge(changes)
        changes = self.log.read(batches[:-1]).unionByName(changes)
        base = self.log.read(batches[-1:])
        changed_keys = changes.select(*self.key)
        merged = self.merge(
            base.join(changed_keys, self.key, "left_semi").unionByName(changes)
        )
        return (
            base.join(changed_keys, self.key, "left_anti")
            .unionByName(merged)
            .select(*self.log.schema.names)
        )
