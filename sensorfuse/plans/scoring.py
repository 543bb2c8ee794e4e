"""Batch scoring with a pre-trained forest loaded from a table of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorfuse.operators import fusion, voting
from sensorfuse.operators.forest import Forest
from sensorfuse.schema import FEATURES, READING_KEY
from sensorfuse.sources.scratch import output_folder, write_and_read
from sensorfuse.sources.tables import read_sensors, read_table


def read_stored_forest(spark: SparkSession, data_dir: str) -> Forest:
    return Forest.from_nodes(read_table(spark, data_dir, "forest_nodes"))


def stored_forest_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each pair of readings, labelled or not, by majority vote, then write the predictions and read them back."""
    pairs = fusion.scorable_pairs(*read_sensors(spark, data_dir)).select(
        *READING_KEY, *FEATURES
    )
    predictions = voting.majority_vote(pairs, read_stored_forest(spark, data_dir))
    return write_and_read(
        predictions, output_folder(spark, "stored_forest_scoring", output_dir)
    )


def stored_forest_timeline(
    spark: SparkSession, data_dir: str, window_ns: int = voting.TIMELINE_WINDOW_NS
) -> DataFrame:
    """Predict one activity per recording and time window (two seconds by default) to smooth noisy per-reading votes."""
    pairs = fusion.scorable_pairs(*read_sensors(spark, data_dir))
    return voting.vote_timeline(pairs, read_stored_forest(spark, data_dir), window_ns)


def stored_forest_leaf_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the examples that reach each leaf, to find leaves that no longer fit the labelled data."""
    examples = fusion.fuse_examples(*read_sensors(spark, data_dir))
    return voting.audit_leaves(examples, read_stored_forest(spark, data_dir))
