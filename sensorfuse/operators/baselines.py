"""Baseline models to compare with the random forest: a linear classifier and k-means seeded from activity means."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.functions.predicates import all_present
from sensorfuse.operators.labels import (
    class_index,
    lookup_class_name,
    collect_classes,
    class_names_array,
)
from sensorfuse.schema import FEATURES
from sensorfuse.sources.scratch import materialize, create_local_df

log = logging.getLogger(__name__)

WEIGHT_PENALTY = 0.005
MAX_LINEAR_ITERATIONS = 2_000
LINEAR_TOLERANCE = 1e-10

CLUSTERS = 6
CLUSTER_ITERATIONS = 10


def _argmin(expressions: Iterable[str]) -> Column:
    """Return the zero-based index of the SQL expression with the smallest value, taking the first on ties."""
    array_sql = f"array({', '.join(expressions)})"
    return F.expr(f"array_position({array_sql}, array_min({array_sql})) - 1")


def _sql_double(value: float) -> str:
    return f"double('{float(value)!r}')"


def _negated_score_sql(intercept: float, weights: Sequence[float]) -> str:
    terms = (
        f"{name} * {_sql_double(weight)}"
        for name, weight in zip(FEATURES, weights, strict=True)
    )
    return f"-({_sql_double(intercept)} + {' + '.join(terms)})"


def _squared_distance_sql(centre: Sequence[float]) -> str:
    differences = (
        f"({name} - {_sql_double(coordinate)})"
        for name, coordinate in zip(FEATURES, centre, strict=True)
    )
    return " + ".join(f"{difference} * {difference}" for difference in differences)


def fit_linear_classifier(
    examples: DataFrame, penalty: float = WEIGHT_PENALTY
) -> DataFrame:
    """Fit softmax regression on unscaled, finite features and return one row of coefficients per ``activity``.

    The loss is the mean cross-entropy plus ``penalty`` times the sum of the squared weights. The
    intercepts sum to 0, and ``correct_rows`` counts each class's correctly classified training examples.
    """
    rows = materialize(examples.select("activity", *FEATURES))
    class_counts = dict(collect_classes(rows.groupBy("activity").count()))
    class_names = sorted(class_counts)
    intercepts, weights = np.zeros(len(class_names)), np.zeros(
        (len(class_names), len(FEATURES))
    )
    if len(class_names) > 1:
        intercepts, weights = _fit_softmax(rows, class_names, penalty)

    correct_counts = {}
    if class_names:
        prediction = lookup_class_name(
            _argmin(map(_negated_score_sql, intercepts, weights)), class_names
        )
        correct_counts = dict(
            rows.filter(prediction == F.col("activity"))
            .groupBy("activity")
            .count()
            .collect()
        )
    weight_columns = ", ".join(f"w_{name} double" for name in FEATURES)
    return create_local_df(
        examples.sparkSession,
        (
            (
                name,
                class_counts[name],
                intercepts[index],
                *weights[index],
                correct_counts.get(name, 0),
            )
            for index, name in enumerate(class_names)
        ),
        f"activity string, n_rows bigint, intercept double, {weight_columns}, correct_rows bigint",
    )


def _fit_softmax(
    rows: DataFrame, class_names: Sequence[str], penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    estimator = LogisticRegression(
        family="multinomial",
        regParam=2 * penalty,
        standardization=False,
        maxIter=MAX_LINEAR_ITERATIONS,
        tol=LINEAR_TOLERANCE,
    )
    model = estimator.fit(
        rows.select(
            class_index(F.col("activity"), class_names).alias("label"),
            array_to_vector(F.array(*FEATURES)).alias("features"),
        )
    )
    if model.summary.totalIterations >= MAX_LINEAR_ITERATIONS:
        log.warning(
            "the linear classifier had not converged after %d steps",
            MAX_LINEAR_ITERATIONS,
        )
    intercepts = model.interceptVector.toArray()
    return intercepts - intercepts.mean(), model.coefficientMatrix.toArray()


def fit_activity_seeded_kmeans(
    points: DataFrame, clusters: int = CLUSTERS, iterations: int = CLUSTER_ITERATIONS
) -> DataFrame:
    """Run exactly ``iterations`` rounds of k-means, initialised from the means of the most frequent activities.

    ``points`` must have finite features and an ``activity`` that is null for unlabelled rows. MLlib's k-means
    does not accept initial centres, so each iteration is one aggregation over the materialised points.
    """
    if iterations < 1:
        raise ValueError("clustering needs at least one iteration")
    mean_aggs = [F.avg(name).alias(name) for name in FEATURES]
    count_aggs = [
        F.count("*").alias("n_rows"),
        F.count_if(F.col("activity") == F.col("centre")).alias("matching_rows"),
        F.count_if(F.col("activity").isNull()).alias("unlabelled_rows"),
    ]
    rows = materialize(points.select("activity", *FEATURES))
    activity_means = (
        rows.filter(all_present("activity"))
        .groupBy("activity")
        .agg(*mean_aggs, count_aggs[0])
    )
    seeds = (
        activity_means.orderBy(F.desc("n_rows"), "activity").limit(clusters).collect()
    )
    centres = {name: coordinates for name, *coordinates, _ in sorted(seeds)}
    cluster_counts = {}
    for _ in range(iterations if centres else 0):
        nearest = _argmin(map(_squared_distance_sql, centres.values()))
        assigned = rows.withColumn("position", nearest).withColumn(
            "centre", class_names_array(centres)[F.col("position")]
        )
        cluster_stats = (
            assigned.groupBy("centre").agg(*mean_aggs, *count_aggs).collect()
        )
        centres |= {row.centre: row[1 : 1 + len(FEATURES)] for row in cluster_stats}
        cluster_counts = {row.centre: row[1 + len(FEATURES) :] for row in cluster_stats}
    coordinates = ", ".join(f"{name} double" for name in FEATURES)
    return create_local_df(
        points.sparkSession,
        (
            (name, *centre, *cluster_counts.get(name, (0, 0, 0)))
            for name, centre in centres.items()
        ),
        f"start_activity string, {coordinates}, n_rows bigint, matching_rows bigint, unlabelled_rows bigint",
    )
