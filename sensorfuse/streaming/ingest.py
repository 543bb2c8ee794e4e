"""Watch the sensor directories and ingest CSV files as they arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sensorfuse.sources.csv_files import read_raw_lines, stream_lines
from sensorfuse.sources.file_checks import PARSE_TASK_BYTES
from sensorfuse.sources.ingest import FILES_PER_COMMIT, load_lines
from sensorfuse.sources.store import Commit, Store
from sensorfuse.streaming.runner import start_stream


def start_csv_ingest(
    sources: Mapping[str, str],
    store: Store,
    every: str | None = None,
    files_per_batch: int = FILES_PER_COMMIT,
    task_bytes: int = PARSE_TASK_BYTES,
) -> StreamingQuery:
    """Append each file's readings to its sensor's table, and record the file in the ledger as loaded or rejected.

    Read the results with ``read_ingested_readings`` and ``read_ledger`` from ``sources.ingest``.
    """

    def ingest_batch(batch: DataFrame, commit: Commit) -> None:
        load_lines(
            commit,
            batch,
            read_raw_lines(batch.sparkSession, sources),
            list(sources),
            task_bytes,
        )

    return start_stream(
        stream_lines(store.root.spark, sources, files_per_batch),
        store,
        ingest_batch,
        every,
    )
