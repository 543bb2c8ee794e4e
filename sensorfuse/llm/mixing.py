"""Resample a corpus to target domain and source proportions using only DataFrame functions.

Each document is soft-assigned to domains by its classifier posteriors and belongs to exactly one source. It has its own
sampling rate, so the expected token count of each domain and source is linear in the rates. Projected gradient descent
on the squared distance to the targets finds non-negative rates. It starts from uniform rates and adjusts them only as
much as needed.

The rates stay on the executors: each iteration is a single aggregation that collects one total per target. The driver
computes the next gradient step from these totals and applies it as a column expression.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.domains import DomainClassifier
from sensorfuse.llm.frames import left_join_replacing_columns, document_key
from sensorfuse.sources.folders import Location
from sensorfuse.sources.reports import write_report
from sensorfuse.sources.scratch import (
    materialize,
    scratch_folder,
    scratch_scope,
    create_local_df,
    write_and_read,
)

log = logging.getLogger(__name__)

STEPS_PER_CHECKPOINT = 12


@dataclass(frozen=True)
class Target:
    """Available, target and expected token counts for one domain or source."""

    kind: str
    name: str | None
    available_tokens: float
    target_tokens: float
    expected_tokens: float


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: ``docs`` is the input with result columns; ``report`` compares target and expected tokens."""

    docs: DataFrame
    report: list[Target]
    converged: bool

    def write_report(self, folder: Location) -> None:
        """Write ``report`` as the ``targets`` table, with a constant ``converged`` column."""
        schema = "kind string, name string, available_tokens double, target_tokens double, expected_tokens double"
        targets = create_local_df(folder.spark, map(astuple, self.report), schema)
        write_report(
            folder, targets=targets.withColumn("converged", F.lit(self.converged))
        )

    def sample(self) -> DataFrame:
        """Repeat each document ``copies`` times, adding a one-based ``copy`` index."""
        sampled = self.docs.filter(F.col("copies") > 0)
        return sampled.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))
        )


def _expected_token_totals(
    doc_shares: DataFrame, rate: Column, n_targets: int
) -> list[float]:
    """Return the expected token count per target. Partial aggregation keeps large sources from becoming hot keys."""
    expected_tokens = doc_shares.select(
        (F.col("n_rows") * F.col("tokens") * rate).alias("drawn"), "shares"
    )
    exploded = expected_tokens.select("drawn", F.inline("shares"))
    totals = dict(
        exploded.groupBy("target").agg(F.sum(F.col("drawn") * F.col("share"))).collect()
    )
    return [totals.get(target, 0.0) for target in range(n_targets)]


def _apply_gradient_steps(steps: list[list[float]], max_rate: float) -> Column:
    """Apply the gradient steps to the ``rate`` column, clipping to [0, ``max_rate``] after each step."""

    def apply_step(rate: Column, step: Column) -> Column:
        updated_rate = F.aggregate(
            "shares",
            rate,
            lambda acc, entry: acc + entry["share"] * step[entry["target"]],
        )
        return F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(max_rate))

    steps_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in step)})" for step in steps
    )
    return (
        F.aggregate(F.expr(f"array({steps_sql})"), F.col("rate"), apply_step)
        if steps
        else F.col("rate")
    )


def _normalise_weights(
    names: list, token_counts: list[float], weights: Mapping | None, temperature: float
) -> list[float]:
    """Normalise the weights to sum to 1, giving zero weight to names with no tokens."""
    raw_weights = [
        n_tokens ** (1 / temperature) if weights is None else weights.get(name, 0)
        for name, n_tokens in zip(names, token_counts)
    ]
    if any(weight < 0 for weight in raw_weights):
        raise ValueError("target weights must not be negative")
    raw_weights = [
        weight * (n_tokens > 0) for weight, n_tokens in zip(raw_weights, token_counts)
    ]
    return [weight / (sum(raw_weights) or 1) for weight in raw_weights]


def _fit_rates(
    doc_shares: DataFrame,
    available: list[float],
    targets: list[float],
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, list[float], bool]:
    """Return the rows with fitted sampling rates, the expected token totals, and whether all are within tolerance.

    The loss weights each target by the inverse of its available tokens, and each rate by its token count. A document's
    domain shares and source shares each sum to 1, so the curvature is at most 2 and any step size below 1 reduces the
    loss.
    """
    steps: list[list[float]] = []
    for iteration in range(max_steps + 1):
        totals = _expected_token_totals(
            doc_shares, _apply_gradient_steps(steps, max_rate), len(targets)
        )
        residuals = [target - total for target, total in zip(targets, totals)]
        converged = all(
            abs(residual) <= tolerance * max(target, 1e-3 * n_tokens)
            for residual, target, n_tokens in zip(residuals, targets, available)
        )
        if converged or iteration == max_steps:
            return (
                doc_shares.withColumn("rate", _apply_gradient_steps(steps, max_rate)),
                totals,
                converged,
            )
        steps.append(
            [
                2 / 3 * residual / (n_tokens or 1)
                for residual, n_tokens in zip(residuals, available)
            ]
        )
        if len(steps) == STEPS_PER_CHECKPOINT:
            doc_shares = materialize(
                doc_shares.withColumn("rate", _apply_gradient_steps(steps, max_rate))
            )
            steps = []


def mix_to_targets(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Mapping[str, float] | None = None,
    source_weights: Mapping[str | None, float] | None = None,
    token_share: float = 1.0,
    temperature: float = 2.0,
    max_rate: float = 8.0,
    tolerance: float = 0.002,
    max_steps: int = 60,
    max_sources: int = 10_000,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> Mixture:
    """Fit per-document sampling rates to the target domain and source proportions.

    Adds ``tokens``, ``domain_posteriors``, ``rate`` and ``copies`` (the stochastically rounded rate).

    The target size is ``token_share`` times the corpus word count. Names missing from the weights get a target of zero.
    Without weights, shares are proportional to the available tokens raised to ``1 / temperature``. If the targets are
    infeasible under ``max_rate``, returns the least-squares approximation after ``max_steps`` with ``converged=False``.

    Null is treated as a separate source. Raises ``ValueError`` for more than ``max_sources`` distinct sources. Null or
    empty text has no tokens and rate 0. Duplicate rows each count towards the totals and get the same ``rate`` and
    ``copies``.
    """
    spark = docs.sparkSession
    domains = classifier.domains
    source = F.col(source_col).cast("string")
    sources = [
        row[0]
        for row in docs.select(source).distinct().limit(max_sources + 1).collect()
    ]
    if len(sources) > max_sources:
        raise ValueError(f"{source_col} has more than max_sources={max_sources} values")
    sources = [None, *sorted(name for name in sources if name is not None)]
    source_index = F.coalesce(
        F.array_position(F.lit(sources[1:]).cast("array<string>"), source), F.lit(0)
    ).cast("int")
    doc_key = document_key(id_col, text_col)
    join_key = F.struct(
        doc_key["id"].alias("id"),
        doc_key["version"].alias("version"),
        source_index.alias("source"),
    )
    shares = F.array_append(
        F.transform(
            "posterior",
            lambda share, index: F.struct(index.alias("target"), share.alias("share")),
        ),
        F.struct(
            (F.col("source") + len(domains)).alias("target"), F.lit(1.0).alias("share")
        ),
    )
    rates_location = scratch_folder(spark) / "rates"
    with scratch_scope():
        keyed = docs.select(
            join_key.alias("key"), F.col(text_col).alias("text")
        ).select("key.*", "text")
        initial_rate = F.lit(min(float(token_share), max_rate))
        doc_shares = materialize(
            classifier.posteriors(keyed).withColumns(
                {"shares": shares, "rate": initial_rate}
            )
        )
        available = _expected_token_totals(
            doc_shares, F.lit(1.0), len(domains) + len(sources)
        )
        domain_tokens = available[: len(domains)]
        source_tokens = available[len(domains) :]
        target_shares = _normalise_weights(
            domains, domain_tokens, domain_weights, temperature
        )
        target_shares += _normalise_weights(
            sources, source_tokens, source_weights, temperature
        )
        targets = [share * token_share * sum(source_tokens) for share in target_shares]
        doc_shares, totals, converged = _fit_rates(
            doc_shares, available, targets, max_rate, tolerance, max_steps
        )
        uniform_draw = (
            F.shiftrightunsigned(F.xxhash64("id", "version", F.lit(seed)), 11) / 2.0**53
        )
        rate = F.when(F.col("tokens") > 0, F.col("rate")).otherwise(0.0)
        results = doc_shares.select(
            F.struct("id", "version", "source").alias("key"),
            "tokens",
            F.map_from_arrays(F.lit(domains).cast("array<string>"), "posterior").alias(
                "domain_posteriors"
            ),
            rate.alias("rate"),
            F.floor(rate + uniform_draw).cast("int").alias("copies"),
        )
        results = write_and_read(results, rates_location)
    if not converged:
        log.warning(
            "the mixture misses its targets by more than %g after %d steps",
            tolerance,
            max_steps,
        )
    kinds = ["domain"] * len(domains) + ["source"] * len(sources)
    report = [
        Target(*row)
        for row in zip(kinds, domains + sources, available, targets, totals)
        if row[2]
    ]
    return Mixture(
        left_join_replacing_columns(docs, join_key, results), report, converged
    )
