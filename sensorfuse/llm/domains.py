"""A naive Bayes domain classifier over hashed words, trained and applied using only built-in DataFrame functions."""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.sources.scratch import materialize

SMOOTHING = 0.1
OTHER_WHITE_SPACE = "\t\n\v\f\r"


def _words(text: Column) -> Column:
    """Split text on whitespace. Consecutive whitespace produces empty strings, and the array is never empty."""
    normalised = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        OTHER_WHITE_SPACE,
        text.cast("string"),
    )
    return F.split(F.coalesce(normalised, F.lit("")), " ")


def _hash_bucket(word: Column, bits: int) -> Column:
    return F.when(word != "", F.shiftrightunsigned(F.xxhash64(word), 64 - bits))


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model. ``weights`` has one row per hash bucket, with per-domain log-probabilities in ``weight_<n>``."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame
    bits: int

    def posteriors(self, docs: DataFrame) -> DataFrame:
        """Compute ``n_rows``, ``tokens`` and ``posterior`` per ``text``, using all other columns as its key.

        Words are not independent, so the log-likelihood is divided by the square root of the token count. This stops a
        long mixed-domain text from being assigned entirely to one domain. A text with no known words gets the priors.
        """
        key_cols = [name for name in docs.columns if name != "text"]
        words = docs.select(
            *key_cols, F.posexplode(_words(F.col("text"))).alias("position", "word")
        )
        buckets = words.select(
            *key_cols,
            "position",
            _hash_bucket(F.col("word"), self.bits).alias("bucket"),
        )
        joined = buckets.join(F.broadcast(self.weights), "bucket", "left")
        weight_cols = [f"weight_{index}" for index in range(len(self.domains))]
        sums = joined.groupBy(*key_cols).agg(
            F.count_if(F.col("position") == 0).alias("n_rows"),
            F.count("bucket").alias("tokens"),
            *(F.sum(name).alias(name) for name in weight_cols),
        )
        sums = sums.withColumn("tokens", F.expr("tokens div n_rows"))
        scale = F.col("n_rows") * F.sqrt(F.greatest("tokens", F.lit(1)))
        log_likelihoods = [F.coalesce(name, F.lit(0.0)) / scale for name in weight_cols]
        log_joint = F.array(*map(operator.add, log_likelihoods, self.log_priors)).cast(
            "array<double>"
        )
        odds = F.transform("joint", lambda x: F.exp(x - F.array_max("joint")))
        total = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
        scored = (
            sums.withColumn("joint", log_joint)
            .withColumn("odds", odds)
            .withColumn("total", total)
        )
        posterior = F.transform("odds", lambda x: x / F.col("total"))
        return scored.select(
            *key_cols, "n_rows", "tokens", posterior.alias("posterior")
        )


def fit_domain_classifier(
    labelled: DataFrame,
    domain_col: str,
    text_col: str = "text",
    bits: int = 16,
    max_domains: int = 64,
) -> DomainClassifier:
    """Fit the classifier on word counts from all rows with a non-null domain, including duplicates.

    The model has at most ``2**bits`` rows of ``max_domains`` weights, which bounds the broadcast size. Raises
    ``ValueError`` if there are more than ``max_domains`` domains.
    """
    train_df = labelled.select(
        F.col(domain_col).cast("string").alias("domain"), F.col(text_col).alias("text")
    )
    train_df = train_df.dropna(subset="domain")
    class_counts = dict(
        train_df.groupBy("domain").count().limit(max_domains + 1).collect()
    )
    if len(class_counts) > max_domains:
        raise ValueError(f"{domain_col} has more than max_domains={max_domains} values")
    domains = sorted(class_counts)
    indexed = train_df.select(
        F.array_position(F.lit(domains).cast("array<string>"), F.col("domain")).alias(
            "number"
        ),
        "text",
    )
    words = indexed.select("number", F.explode(_words(F.col("text"))).alias("word"))
    weight_cols = [f"weight_{index}" for index in range(len(domains))]
    counts = (
        words.select("number", _hash_bucket(F.col("word"), bits).alias("bucket"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n"),
            *(
                F.count_if(F.col("number") == index).alias(name)
                for index, name in enumerate(weight_cols, 1)
            ),
        )
    )
    counts = materialize(counts).filter(F.col("bucket").isNotNull())
    n_buckets, *totals = counts.agg(F.count("*"), *map(F.sum, weight_cols)).first()
    weights = [
        F.log(
            (F.col(name) + SMOOTHING) / ((total or 0) + SMOOTHING * max(n_buckets, 1))
        ).alias(name)
        for name, total in zip(weight_cols, totals, strict=True)
    ]
    log_priors = [
        math.log(class_counts[domain] / sum(class_counts.values()))
        for domain in domains
    ]
    return DomainClassifier(
        domains, log_priors, counts.select("bucket", *weights), bits
    )
