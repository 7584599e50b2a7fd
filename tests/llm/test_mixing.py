"""Tests for soft-membership data mixing: classification of held-out texts and sampling rates against targets."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ringmeter.llm import queries
from ringmeter.llm.mixing import rates
from ringmeter.llm.mixing.domains import fit_domains
from tests.compare import records, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_prose,
)

DOMAINS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def overlapping(spark):
    """Return documents with soft membership in all three domains, and their token mass per domain."""
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 500, 3_000)
    posteriors = rng.dirichlet([1.2, 0.5, 0.3], 3_000)
    table = pa.table(
        {
            "doc_id": np.arange(3_000),
            "tokens": tokens,
            "posteriors": posteriors.tolist(),
        }
    )
    return spark.createDataFrame(table), tokens[:, None] * posteriors


def fit_mixture(overlapping, weights, **options):
    mixture = rates.fit_mixture(overlapping[0], DOMAINS, weights, **options)
    doc_rates, copies = map(
        np.array,
        zip(
            *collect_by_doc_id(
                rates.with_copy_counts(overlapping[0], mixture), "rate", "copies"
            )
        ),
    )
    return mixture, doc_rates, copies


def test_expected_totals_meet_targets_with_clipped_rates(overlapping):
    mixture, doc_rates, copies = fit_mixture(
        overlapping, {"a": 3, "b": 3, "c": 4}, volume=0.5, max_rate=2
    )
    token_mass = overlapping[1]
    assert doc_rates @ token_mass / token_mass.sum() == pytest.approx(
        [0.15, 0.15, 0.2], abs=0.001
    )
    assert doc_rates @ token_mass == pytest.approx([*mixture.expected_tokens.values()])
    assert (doc_rates.min(), doc_rates.max()) == (0, 2)
    assert (
        np.abs(copies - doc_rates) < 1
    ).all() and copies @ token_mass == pytest.approx(doc_rates @ token_mass, rel=0.05)


def test_infeasible_targets_are_approximated_and_logged(overlapping, caplog):
    mixture, doc_rates, _ = fit_mixture(
        overlapping, {"c": 1, "unheard of": 1}, max_rate=1, max_steps=8
    )
    assert "domain c gets" in caplog.text and "domain unheard of gets 0" in caplog.text
    before = overlapping[1].sum(axis=0)
    after = doc_rates @ overlapping[1]
    assert (
        after[2] / after.sum() > 1.5 * before[2] / before.sum()
        and 0 <= doc_rates.min() <= doc_rates.max() <= 1
    )
    with pytest.raises(ValueError):
        fit_mixture(overlapping, {"a": 0})


def test_resamples_partially_labeled_corpus_to_equal_shares(spark):
    langs = ["de" if i % 5 == 0 else "en" for i in range(500)]
    docs = make_documents(
        spark, [generate_prose(i, 60, lang) for i, lang in enumerate(langs)]
    )
    labels_df = spark.createDataFrame(
        [*enumerate(langs[:100]), (None, "fr"), (3, None)], "doc_id long, domain string"
    )
    model = fit_domains(docs, labels_df)
    posteriors_df = rates.with_domain_posteriors(docs, model)
    assert [
        model.domains[np.argmax(probs)]
        for probs in collect_by_doc_id(posteriors_df, "posteriors")
    ] == langs

    mixture = rates.fit_mixture(posteriors_df, model.domains, {"en": 1, "de": 1})
    conflicting_df = docs.withColumns(
        {name: lit("own") for name in ("copy", "rate", "tokens")}
    )
    resampled_df = rates.resample_documents(conflicting_df, model, mixture)
    ids = [doc_id for (doc_id,) in collect_tuples(resampled_df, "doc_id")]
    assert resampled_df.columns == conflicting_df.columns and collect_tuples(
        resampled_df.select("copy", "rate").distinct()
    ) == [("own", "own")]
    assert np.mean([langs[doc_id] == "de" for doc_id in ids]) == pytest.approx(
        0.5, abs=0.04
    )
    assert np.bincount(ids, minlength=500).tolist() == collect_by_doc_id(
        rates.with_copy_counts(posteriors_df, mixture), "copies"
    )

    edge_cases = collect_by_doc_id(
        rates.with_domain_posteriors(make_documents(spark, EDGE_CASE_TEXTS), model),
        "tokens",
        "posteriors",
    )
    assert edge_cases[0] == edge_cases[1] == (
        0,
        pytest.approx([0.2, 0.8]),
    ) and edge_cases[-1] == (60_000, pytest.approx([0, 1]))


@pytest.mark.parametrize("texts", [[], [(None, None), (1, "a b"), (1, "a b")]])
def test_resampling_is_noop_without_labels(spark, texts):
    docs = make_documents(spark, texts)
    model = fit_domains(docs, docs.selectExpr("doc_id", "source AS domain"))
    mixture = rates.fit_mixture(
        rates.with_domain_posteriors(docs, model), model.domains, {"en": 1}
    )
    assert collect_tuples(
        rates.resample_documents(docs, model, mixture)
    ) == collect_tuples(docs)


def test_query_meets_configured_domain_weights(spark, sample_dir):
    rows = records(queries.mixture_rates(spark, sample_dir))
    total_tokens = sum(row["tokens"] for row in rows)
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        expected_tokens = sum(
            row["rate"] * row["tokens"] * dict(row["posteriors"])[domain]
            for row in rows
        )
        assert expected_tokens / total_tokens == pytest.approx(weight, abs=0.001)
