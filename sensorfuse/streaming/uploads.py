"""Maintain the latest uploaded version of each reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorfuse.operators.corrections import (
    is_valid_upload,
    get_latest_versions,
    recording_bucket_key,
)
from sensorfuse.sources.store import Commit, Store
from sensorfuse.streaming.history import HistoryTable
from sensorfuse.streaming.runner import start_stream

LATEST = "latest"
QUARANTINE = "set_aside"


def start_latest_uploads(
    uploads: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest upload for each key into ``LATEST``, with the key's message count in ``n_versions``.

    Uploads with an unknown sensor or an incomplete key go to ``QUARANTINE``. Redelivered messages
    are deduplicated for both tables.
    """
    history = HistoryTable("uploads", recording_bucket_key())

    def upsert(batch: DataFrame, commit: Commit) -> None:
        messages = history.first_seen(commit, batch, ["upload_id"])
        commit.append(QUARANTINE, messages.filter(~is_valid_upload()))
        versions = messages.filter(is_valid_upload()).withColumn(
            "n_versions", F.lit(1).cast("long")
        )
        commit.fold(
            LATEST,
            versions,
            recording_bucket_key(),
            lambda rows: get_latest_versions(rows, "n_versions"),
        )

    return start_stream(uploads, store, upsert, every)
