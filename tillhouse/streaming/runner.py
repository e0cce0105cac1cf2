"""File stream ingestion with exactly-once micro-batch commits to the warehouse."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.loads.step import LoadResult, run_step
from tillhouse.schema import Table
from tillhouse.sources.tables import Transaction
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Arrivals:
    """A landing directory of Parquet files and its trigger settings.

    With an `interval` such as "1 minute" the query keeps running; without one it processes all
    available files and stops. `files_per_batch` splits a backlog across several micro-batches.
    """

    path: str
    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        reader = spark.readStream.schema(table.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)


def start_stream(
    warehouse: Warehouse,
    name: str,
    source: Arrivals,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], LoadResult],
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `process_batch` on each micro-batch of `stream_df` in its own logged transaction.

    Spark replays a batch if the query stops between the warehouse commit and the checkpoint
    commit. The batch id is committed atomically with the data, so a replay is detected and writes
    nothing. The checkpoint is stored inside the warehouse because the two must stay in sync.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        def process_once(transaction: Transaction) -> LoadResult:
            if transaction.claim(f"stream/{name}", batch_id):
                return process_batch(transaction, batch_df)
            # Stateful operators only commit their state if the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
            return LoadResult()

        run_step(warehouse, name, process_once, f"{name}_{batch_id}")

    trigger_options = (
        {"processingTime": source.interval}
        if source.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger_options)
        .foreachBatch(commit_batch)
        .start()
    )
