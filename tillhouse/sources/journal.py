"""ETL run log: records a start and an end event per load and aggregates them to one row per run.

Events are written outside the load's transaction, so a failed run is logged even though its data
is never committed.
"""

from __future__ import annotations

import socket
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions.dates import epoch_seconds
from tillhouse.schema import ETL_LOG_EVENTS
from tillhouse.sources.files import JsonDocumentStore
from tillhouse.sources.tables import to_ddl, create_empty_df

# Run statuses. Any status other than STARTED is terminal.
STARTED = "Inicio"
FINISHED = "Fin"
FAILED = "Error"


def aggregate_run_events(events: DataFrame) -> DataFrame:
    """Return one row per started run, combining its earliest start event and latest end event.

    Events are ordered by `logged_at`, then `event_id`, so out-of-order and duplicate events do
    not affect the result. A run without an end event keeps the `STARTED` status.
    """
    start_event_expr = f"""min_by(
        struct(process_name, logged_at AS started_at, batch_id, user_name, host_name),
        if(status = '{STARTED}', struct(logged_at, event_id), NULL)) AS opening"""
    end_event_expr = f"""max_by(
        struct(status, error_message, logged_at AS ended_at,
               rows_processed, rows_inserted, rows_updated),
        if(status != '{STARTED}', struct(logged_at, event_id), NULL)) AS closing"""
    return (
        events.filter("log_id IS NOT NULL")
        .groupBy("log_id")
        .agg(expr(start_event_expr), expr(end_event_expr))
        .filter("opening IS NOT NULL")
        .selectExpr("log_id", "opening.*", "closing.*")
        .select(
            "log_id",
            "process_name",
            expr(f"coalesce(status, '{STARTED}') AS status"),
            "error_message",
            "started_at",
            "ended_at",
            (epoch_seconds("ended_at") - epoch_seconds("started_at")).alias(
                "duration_seconds"
            ),
            "rows_processed",
            "rows_inserted",
            "rows_updated",
            "batch_id",
            "user_name",
            "host_name",
        )
    )


class RunEventLog:
    """Append-only log of run events, stored as JSON files in a directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = JsonDocumentStore(spark, path)

    def start(self, process_name: str, batch_id: str | None = None) -> int:
        """Log the start of a run and return its `log_id`, which any job can pass to `finish`."""
        log_id = time.time_ns()
        origin = {
            "user_name": self._spark.sparkContext.sparkUser(),
            "host_name": socket.gethostname(),
        }
        self._log(
            STARTED,
            log_id=log_id,
            process_name=process_name,
            batch_id=batch_id,
            **origin,
        )
        return log_id

    def finish(
        self, log_id: int, error_message: str | None = None, **counts: int
    ) -> None:
        """Log the end of a run, marking it as failed if `error_message` is given.

        Supported counts are `rows_processed`, `rows_inserted` and `rows_updated`.
        """
        status = FINISHED if error_message is None else FAILED
        self._log(status, log_id=log_id, error_message=error_message, **counts)

    @contextmanager
    def run(self, process_name: str, batch_id: str | None) -> Iterator[dict[str, int]]:
        """Log the enclosed block as a run. Exceptions are logged and re-raised.

        Yields a dictionary containing the `log_id`, to which the caller can add row counts.
        """
        run_info = {"log_id": self.start(process_name, batch_id)}
        try:
            yield run_info
        except Exception as error:
            self.finish(run_info["log_id"], str(error) or repr(error))
            raise
        self.finish(**run_info)

    def events(self) -> DataFrame:
        """Return all logged events."""
        if not self._folder.exists():
            return create_empty_df(self._spark, to_ddl(ETL_LOG_EVENTS.sql_types))
        return self._spark.read.schema(ETL_LOG_EVENTS.schema).json(self._folder.path)

    def _log(self, status: str, **fields: object) -> None:
        event_id = time.time_ns()
        event = {
            "event_id": event_id,
            "status": status,
            "logged_at": datetime.now().isoformat(),
        }
        self._folder.publish(str(event_id), event | fields)
