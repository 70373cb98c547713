"""Replay stored tables through file-based and streaming jobs, for backfills or validation.

Rows are replayed unchanged and in order, through the same readers as live input.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from postloom.storage import files
from postloom.storage.scratch import scratch_path

NUM_REPLAY_BATCHES = 2


def write_temp_text_files(lines: DataFrame) -> str:
    """Write the ``line`` column as text files in a scratch directory and return its path."""
    output_dir = scratch_path(lines.sparkSession, "lines")
    lines.select("line").write.text(output_dir)
    return output_dir


class ReplaySource:
    """Replays a table into a scratch directory, batched by consecutive ranges of ``order_col`` (must be non-null).

    Batches are written as Parquet, or as text files containing the ``line`` column if ``as_text`` is set.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_col: str,
        as_text: bool = False,
        deliveries: int = NUM_REPLAY_BATCHES,
    ):
        self.folder = scratch_path(rows.sparkSession, "inbox")
        self.rows = rows
        self.as_text = as_text
        files.make_folder(rows.sparkSession, self.folder)
        order_key = (
            F.unix_micros(order_col)
            if isinstance(rows.schema[order_col].dataType, TimestampType)
            else F.col(order_col)
        )
        min_key, max_key = (
            value or 0 for value in rows.agg(F.min(order_key), F.max(order_key)).first()
        )
        boundaries = [
            min_key + (max_key + 1 - min_key) * i // deliveries
            for i in range(deliveries + 1)
        ]
        self.parts = [
            rows.filter(order_key.between(start, end - 1))
            for start, end in pairwise(boundaries)
        ]

    def stream(self) -> DataFrame:
        """Stream the batches as they are written. Only applies to Parquet sources."""
        return self.rows.sparkSession.readStream.schema(self.rows.schema).parquet(
            self.folder
        )

    def deliver(self, batch_df: DataFrame) -> None:
        if self.as_text:
            batch_df.select("line").write.mode("append").text(self.folder)
        else:
            batch_df.write.mode("append").parquet(self.folder)


def replay(run_job: Callable[[], DataFrame], *sources: ReplaySource) -> DataFrame:
    """Write the batches in order, resuming the job from its checkpoint after each, and return its last result."""
    for batches in zip(*(source.parts for source in sources), strict=True):
        for source, batch_df in zip(sources, batches, strict=True):
            source.deliver(batch_df)
        result = run_job()
    return result
