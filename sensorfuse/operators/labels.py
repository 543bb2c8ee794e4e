"""Class vocabularies and conversion between class names and class indices."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import is_valid_index
from sensorfuse.functions.values import entry_at, nested_literal
from sensorfuse.operators.ordered import (
    with_sort_position,
    with_running_aggregates,
    sum_before,
)
from sensorfuse.schema import FEATURES, READING_KEY

# A classifier stores one value per class in every tree node. More classes than this indicates a
# free-text label column, so the job fails with a clear error instead of running out of memory.
MAX_CLASSES = 1_000


def _count_classes(rows: DataFrame, weight: Column | None = None) -> DataFrame:
    return rows.groupBy("activity").agg(
        (F.count("*") if weight is None else F.sum(weight)).alias("n_rows")
    )


def _frequency_order() -> list[Column]:
    return [F.desc("n_rows"), F.asc("activity")]


def learn_vocabulary(rows: DataFrame, weight: Column | None = None) -> DataFrame:
    """Return each ``activity`` with its ``n_rows`` and class index ``label``, by descending frequency, then name.

    The result is computed eagerly and is cheap to reuse. Up to ``MAX_CLASSES`` labels become a local DataFrame, which
    joins without a shuffle. Larger vocabularies, such as free text, get the same indices in parallel, slice by slice.
    """
    counts = _count_classes(rows, weight)
    top_classes = counts.orderBy(*_frequency_order()).limit(MAX_CLASSES + 1).toArrow()
    if len(top_classes) <= MAX_CLASSES:
        indices = pa.array(range(len(top_classes)), pa.float64())
        return rows.sparkSession.createDataFrame(
            top_classes.append_column("label", indices)
        )
    indexed = with_running_aggregates(
        with_sort_position(counts, *_frequency_order()), [], label=sum_before(F.lit(1))
    )
    return indexed.select(*counts.columns, F.col("label").cast("double"))


def collect_classes(classes: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per class, raising ``ValueError`` if it exceeds ``MAX_CLASSES``."""
    rows = classes.limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(
            f"the labels hold more than {MAX_CLASSES} classes; map them to fewer first"
        )
    return rows


def learn_class_names(rows: DataFrame) -> list[str]:
    """Return the vocabulary as a list of class names in index order."""
    return [
        row.activity
        for row in collect_classes(_count_classes(rows).orderBy(*_frequency_order()))
    ]


def _index_or_fail(index: Column, name: Column) -> Column:
    message = F.concat(
        F.lit("label outside the vocabulary: "), F.coalesce(name, F.lit("(missing)"))
    )
    return F.when(index.isNull(), F.raise_error(message)).otherwise(index)


def encode_labels(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each row's class index as ``label``. An out-of-vocabulary activity fails the job."""
    encoded = rows.join(vocabulary.select("activity", "label"), "activity", "left")
    return encoded.withColumn(
        "label", _index_or_fail(F.col("label"), F.col("activity"))
    )


def class_names_array(class_names: Sequence[str]) -> Column:
    return nested_literal(class_names, "array<string>")


def class_index(name: Column, class_names: Sequence[str]) -> Column:
    """Look up a class's index in a model's vocabulary. An out-of-vocabulary name fails the job."""
    position = F.array_position(class_names_array(class_names), name)
    return _index_or_fail(F.when(position > 0, position - 1).cast("double"), name)


def lookup_class_name(index: Column, class_names: Sequence[str]) -> Column:
    """Return the class name at an index in a model's vocabulary, or null if the index is invalid."""
    return entry_at(class_names_array(class_names), index)


def assemble_matrix(
    examples: DataFrame, vocabulary: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Build the training input: reading key, ``activity``, its class index ``label`` and the unscaled ``features``."""
    encoded = encode_labels(examples, vocabulary)
    return encoded.select(
        *READING_KEY, "activity", "label", F.array(*features).alias("features")
    )


def with_class_names(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the vocabulary of each row's run as ``class_names``; null for an unknown run."""
    return rows.join(runs.select("run_id", "class_names"), "run_id", "left")


def decode_prediction_log(prediction_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Decode logged labels and predictions to class names, recording the reason for any failure in ``problem``."""
    class_names = F.col("class_names")
    label = F.col("label")
    prediction = F.col("prediction")
    has_invalid_index = ~is_valid_index(label, class_names) | ~is_valid_index(
        prediction, class_names
    )
    return with_class_names(prediction_log, runs).select(
        "reading_id",
        "run_id",
        entry_at(class_names, label).alias("activity"),
        entry_at(class_names, prediction).alias("predicted_label"),
        F.when(class_names.isNull(), "unknown_run")
        .when(has_invalid_index, "bad_index")
        .alias("problem"),
    )
