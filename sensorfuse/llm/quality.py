"""Quality scores from a sparse ensemble of rules (Friedman and Popescu, "Predictive learning via rule ensembles").

Shallow trees are trained on the statistics of labelled texts. Every root-to-node path is a candidate rule, and a lasso
logistic regression selects and weights a sparse subset. The model is a human-readable list of rules, evaluated as a
single Spark column expression.
"""

from __future__ import annotations

import math
import operator
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorfuse.llm.frames import sample_labelled_documents
from sensorfuse.llm.text_statistics import STATISTICS, with_statistics
from sensorfuse.sources.scratch import materialize, scratch_scope

FIT_PARTITIONS = 4
BRANCH_PATTERN = re.compile(
    r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True, order=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    @classmethod
    def of_path(cls, path: list[Condition]) -> Rule:
        """Build a rule from a decision path.

        Bounds only tighten with depth, so only the last upper and lower bound on each statistic are kept.
        """
        return cls(
            tuple(
                sorted(
                    {
                        (condition.statistic, condition.above): condition
                        for condition in path
                    }.values()
                )
            )
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def column(self) -> Column:
        """Return an indicator column: 1.0 where the rule holds, otherwise 0.0."""
        return F.expr(str(self)).cast("double")


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return "\n".join(
            [
                f"{self.intercept:+.3f} always",
                *(f"{weight:+.3f} if {rule}" for rule, weight in ranked),
            ]
        )

    def column(self) -> Column:
        """Return the probability of label 1 as an expression over the ``STATISTICS`` columns."""
        terms = [rule.column() * weight for rule, weight in self.weights.items()] or [
            F.lit(0.0)
        ]
        while len(terms) > 1:
            terms = [
                reduce(operator.add, terms[start : start + 8])
                for start in range(0, len(terms), 8)
            ]
        return 1 / (1 + F.exp(-(terms[0] + self.intercept)))

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the text statistics and a ``quality_score`` in [0, 1]. All statistics are 0 for null or empty text."""
        return with_statistics(docs, text_col).withColumn(
            "quality_score", self.column()
        )


def extract_tree_rules(debug_string: str) -> list[Rule]:
    """Parse an MLlib forest's ``toDebugString`` and return the distinct rules from its root-to-node paths."""
    rules, path = set(), []
    for indent, feature, comparison, threshold in BRANCH_PATTERN.findall(debug_string):
        path = [branch for branch in path if branch[0] < len(indent)]
        path.append(
            (
                len(indent),
                Condition(
                    STATISTICS[int(feature)], comparison == ">", float(threshold)
                ),
            )
        )
        rules.add(Rule.of_path([condition for _, condition in path]))
    return sorted(rules)


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_fit_rows: int = 50_000,
    trees: int = 30,
    max_depth: int = 3,
    l1_penalty: float = 1e-3,
    seed: int = 7,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_fit_rows`` documents, selected by ``sample_labelled_documents``.

    A higher ``l1_penalty`` keeps fewer rules. If either class is missing from the sample, the ensemble is
    intercept-only and predicts the smoothed proportion of label 1 for every text.
    """
    with scratch_scope():
        sample = sample_labelled_documents(
            docs, labels, label_col, max_fit_rows, id_col, text_col
        )
        examples = materialize(with_statistics(sample).drop("text"))
        n_rows, n_positive = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        intercept_only = RuleEnsemble(
            math.log((n_positive + 1) / (n_rows - n_positive + 1)), {}
        )
        if n_positive in (0, n_rows):
            return intercept_only
        # MLlib bootstraps per partition, so partition and sort deterministically to make the fit reproducible.
        partitioned = examples.repartition(FIT_PARTITIONS, "id").sortWithinPartitions(
            "id", *STATISTICS
        )
        estimator = RandomForestClassifier(
            numTrees=trees,
            maxDepth=max_depth,
            maxBins=64,
            subsamplingRate=0.5,
            seed=seed,
        )
        forest = estimator.fit(
            partitioned.select(
                "label", array_to_vector(F.array(*STATISTICS)).alias("features")
            )
        )
        rules = extract_tree_rules(forest.toDebugString)
        if not rules:
            return intercept_only
        # Aggregate documents with the same rule features and label into one weighted example.
        rule_features = examples.select(
            "label", F.array(*(rule.column() for rule in rules)).alias("met")
        )
        weighted_examples = materialize(
            rule_features.groupBy("label", "met").count().repartition(FIT_PARTITIONS)
        )
        lasso = LogisticRegression(
            elasticNetParam=1.0,
            regParam=l1_penalty,
            maxIter=50,
            tol=1e-4,
            weightCol="count",
        )
        lasso_model = lasso.fit(
            weighted_examples.withColumn("features", array_to_vector("met"))
        )
    weights = zip(rules, lasso_model.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )
