import random
import re

import numpy as np
import pytest

from sensorfuse.llm.domains import fit_domain_classifier
from sensorfuse.llm.mixing import mix_to_targets
from sensorfuse.llm.queries import mixing_rates
from sensorfuse.sources.folders import Location
from sensorfuse.sources.reports import read_report
from tests.event_log import events_logged
from tests.llm.corpus import make_edge_case_documents, make_prose

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(1)
    rows = [
        (make_prose(rng, 10, lang), lang)
        for lang in ("aa", "bb", "cc")
        for _ in range(30)
    ]
    return fit_domain_classifier(
        spark.createDataFrame(
            [*rows, (None, "aa"), ("x", None)], "text string, topic string"
        ),
        "topic",
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Create documents skewed towards one domain and one source. Every tenth text mixes two domains evenly."""
    rng, rows = random.Random(2), []
    for doc_id in range(900):
        langs = (
            ["aa", "bb"]
            if doc_id % 10 == 0
            else rng.choices(["aa", "bb", "cc"], [6, 2, 2]) * 2
        )
        text = "\n".join(make_prose(rng, 1, lang) for lang in langs)
        rows.append((doc_id, text, rng.choices(["big", "small", None], [7, 2, 1])[0]))
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def test_expected_tokens_meet_domain_and_source_targets(docs, classifier):
    domains = {"aa": 0.2, "bb": 0.5, "cc": 0.3}
    sources = {"big": 0.5, "small": 0.4, None: 0.1}
    mixture = mix_to_targets(docs, classifier, domains, sources, token_share=0.8)
    rows = mixture.docs.collect()
    assert mixture.converged and all(
        row.tokens == len(row.text.split()) and row.rate >= 0 for row in rows
    )
    token_budget = 0.8 * sum(row.tokens for row in rows)
    for domain, share in domains.items():
        assert sum(
            row.rate * row.tokens * row.domain_posteriors[domain] for row in rows
        ) == pytest.approx(share * token_budget, rel=0.003)
    for source, share in sources.items():
        assert sum(
            row.rate * row.tokens for row in rows if row.source == source
        ) == pytest.approx(share * token_budget, rel=0.003)
    assert sum(0.05 < row.domain_posteriors["aa"] < 0.95 for row in rows) > 10
    assert all(abs(row.copies - row.rate) < 1 for row in rows)
    assert (
        mixture.sample().count()
        == sum(row.copies for row in rows)
        == pytest.approx(sum(row.rate for row in rows), rel=0.06)
    )
    assert all(
        row.expected_tokens == pytest.approx(row.target_tokens, rel=0.003)
        for row in mixture.report
    )


def test_rates_match_numpy_projected_gradient_descent(docs, classifier):
    domains = {"aa": 0.05, "bb": 0.15, "cc": 0.8}
    sources = {"big": 0.3, "small": 0.6, None: 0.1}
    rows = mix_to_targets(
        docs, classifier, domains, sources, max_rate=3, tolerance=0, max_steps=14
    ).docs.collect()
    shares = np.array(
        [
            [
                *map(row.domain_posteriors.get, domains),
                *(row.source == s for s in sources),
            ]
            for row in rows
        ]
    )
    tokens = np.array([row.tokens for row in rows])
    rates = np.ones(len(rows))
    targets = tokens.sum() * np.array([*domains.values(), *sources.values()])
    for _ in range(14):
        rates = (
            rates
            + 2 / 3 * shares @ ((targets - rates * tokens @ shares) / (tokens @ shares))
        ).clip(0, 3)
    assert [row.rate for row in rows] == pytest.approx(rates.tolist())


def test_infeasible_targets_report_non_convergence_and_keep_rates_in_bounds(
    docs, classifier
):
    mixture = mix_to_targets(
        docs, classifier, {"cc": 1}, {"big": 1}, max_rate=2, max_steps=4
    )
    rates = [row.rate for row in mixture.docs.collect()]
    assert not mixture.converged and (min(rates), max(rates)) == (0, 2)


def test_handles_edge_case_rows_and_empty_input(spark, classifier):
    edge_case_df = make_edge_case_documents(spark, "source", "rate", "tokens", "copies")
    rows = mix_to_targets(edge_case_df, classifier, max_steps=2).docs.collect()
    assert len(rows) == 10 and {
        row.doc_id for row in rows if (row.tokens, row.rate, row.copies) == (0, 0, 0)
    } == {0, 1, 2}
    assert [row.tokens for row in rows if row.doc_id in (4, 7)].count(1) == 2 and max(
        row.tokens for row in rows
    ) == 100_000
    assert mix_to_targets(edge_case_df.limit(0), classifier).sample().count() == 0
    untrained_classifier = fit_domain_classifier(edge_case_df.limit(0), "source")
    assert {
        row.rate
        for row in mix_to_targets(edge_case_df, untrained_classifier).docs.collect()
    } == {0, 1}


def test_mixing_rates_job_reports_fit_and_runs_no_python_on_executors(
    spark, small_study, tmp_path
):
    event_log_dir = Location(spark, str(tmp_path / "events"))
    event_log_dir.make()
    with events_logged(event_log_dir, "mixing"):
        rates = mixing_rates(spark, small_study, str(tmp_path / "out")).collect()
    assert len(rates) == 1000 and all(row.converged for row in rates)
    targets = read_report(spark, str(tmp_path / "out"), "targets").collect()
    assert targets and all(
        row.expected_tokens == pytest.approx(row.target_tokens, rel=0.003)
        for row in targets
    )
    plan_nodes = " ".join(
        re.findall(
            r'"nodeName":"([^"]+)"', (tmp_path / "events" / "mixing").read_text()
        )
    )
    assert "HashAggregate" in plan_nodes and not any(
        keyword in plan_nodes for keyword in ("Python", "Pandas", "Arrow")
    )
