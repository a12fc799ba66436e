"""Run streams that ingest Parquet files from a landing folder into a store's tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampNTZType

from changetrail.functions.dates import epoch_seconds
from changetrail.storage.derived import Derivation
from changetrail.storage.filesystem import Location, resolve_existing_uri
from changetrail.storage.scratch import materialize, scratch_scope
from changetrail.storage.store import Store

LAST_BATCH = "last_batch"


def _split_into_ranges(df: DataFrame, column: str, max_ranges: int) -> list[DataFrame]:
    """Split `df` into at most `max_ranges` similarly sized ranges of a non-null numeric or timestamp column."""
    is_timestamp = isinstance(df.schema[column].dataType, TimestampNTZType)
    value = epoch_seconds(F.col(column)) if is_timestamp else F.col(column)
    probabilities = [i / max_ranges for i in range(1, max_ranges + 1)]
    (quantiles,) = df.select(
        F.percentile_approx(value, probabilities, accuracy=100)
    ).first()
    boundaries = sorted(set((quantiles or [])[:-1]))
    range_index = sum(
        ((value > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    return [df.where(range_index == i) for i in range(len(boundaries) + 1)]


@dataclass(frozen=True)
class Stream:
    """A stream that passes micro-batches with the given `schema` to `publish`, which keeps its state in the store.

    The stream checkpoints to the store's folder and resumes from there, so a store belongs to one stream
    and one landing folder. `prepare` runs on every start, even if there is no new data.
    """

    store: Store
    schema: str
    publish: Callable[[DataFrame], object]
    prepare: Callable[[], object] | None = None

    @classmethod
    def deriving(cls, derivation: Derivation, schema: str) -> Stream:
        """Build a stream that stores its input and replays it when started with different settings."""
        return cls(derivation.store, schema, derivation.add, derivation.adopt_settings)

    def start(
        self,
        landing_path: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Ingest new files from `landing_path`, oldest first. Set `every` (e.g. '5 minutes') to keep polling."""
        spark = self.store.spark
        landing_path = resolve_existing_uri(self.store.spark, landing_path)
        if self.prepare:
            with scratch_scope():
                self.prepare()
        # By default, Spark ignores new files whose modification time is over a week older than the latest file's.
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(landing_path).writeStream.foreachBatch(
            self._publish_once
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.option(
            "checkpointLocation", f"{self.store.root}/_progress"
        ).start()

    def catch_up(self, landing_path: str) -> None:
        """Process all available files and stop. The tables are created even if no data has ever arrived."""
        self.start(landing_path).awaitTermination()
        if not self.store.version:
            with self.store.transaction():
                self.publish(self.store.spark.createDataFrame([], self.schema))

    def backfill(
        self,
        df: DataFrame,
        keys: Sequence[str],
        arrival_col: str,
        landing_path: str,
        max_batches: int = 3,
    ) -> None:
        """Ingest historical rows that predate the stream, in `arrival_col` order.

        Rows whose `keys` are not yet in `landing_path` are copied there unchanged, in similarly sized batches that
        become visible one at a time. A table whose files are already in arrival order needs no copy: use its folder
        as the landing folder.
        """
        spark = self.store.spark
        if Location(spark, landing_path).exists():
            self.catch_up(landing_path)
            ingested_df = spark.read.schema(self.schema).parquet(landing_path)
            missing_keys_df = materialize(
                df.select(*keys).join(ingested_df, list(keys), "anti")
            )
            if missing_keys_df.isEmpty():
                return
            df = df.join(missing_keys_df, list(keys), "semi")
        for batch_df in _split_into_ranges(df, arrival_col, max_batches):
            batch_df.write.mode("append").parquet(landing_path)
            self.catch_up(landing_path)

    def _publish_once(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish a batch idempotently, skipping one that was committed just before a shutdown and then redelivered."""
        if batch_id != self.store.notes.get(LAST_BATCH):
            with scratch_scope(), self.store.transaction():
                self.publish(batch_df)
                for table in self.store:
                    self.store.compact(table)
                self.store.notes[LAST_BATCH] = batch_id
