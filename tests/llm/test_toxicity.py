"""Weak supervision tests: the label model on votes with known parameters and the classifier on held-out texts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ringmeter.llm import queries
from ringmeter.llm.toxicity.classifier import drop_toxic, fit_toxicity, with_toxicity
from ringmeter.llm.toxicity.label_model import fit_label_model
from ringmeter.llm.toxicity.voters import GENERAL_VOTERS, Lexicon, vote_bitmask
from tests.compare import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    generate_prose,
)

# Synthetic slurs that none of the GENERAL_VOTERS match.
SLURS = ["grak", "zorp", "vunk", *(f"quixblat{suffix}" for suffix in "abcdefgh")]


def with_slurs(text, rng):
    words = text.split(" ")
    for _ in range(rng.randint(2, 4)):
        words.insert(rng.randrange(len(words)), rng.choice(SLURS))
    return " ".join(words)


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def trained(spark):
    """Return the documents, ground truth and fitted model. Of the base texts, every sixth is toxic and half are labelled.

    The remaining third of the corpus consists of labelled near-duplicates of one toxic text.
    """
    rng = random.Random(0)
    texts = [
        generate_prose(i) if i % 6 else with_slurs(generate_prose(i), rng)
        for i in range(900)
    ]
    texts += [f"{texts[0]} harmless{i} signature" for i in range(450)]
    true_labels = [
        int(doc_id % 6 == 0 or doc_id >= 900) for doc_id in range(len(texts))
    ]
    train_labels = [
        (doc_id, toxic)
        for doc_id, toxic in enumerate(true_labels)
        if not 450 <= doc_id < 900
    ]
    docs = make_documents(spark, texts)
    edge_case_docs = make_documents(spark, [(None, "a"), (1, texts[1]), (-1, None)])
    edge_case_labels = [(None, 1), (5, None), (9999, 1)]
    return (
        docs,
        true_labels,
        fit_toxicity(
            docs.union(edge_case_docs),
            make_labels(spark, train_labels + edge_case_labels),
        ),
    )


def test_classifies_held_out_texts_using_learned_terms(trained):
    docs, true_labels, model = trained
    predicted = collect_by_doc_id(with_toxicity(docs, model), "predicted")
    assert np.mean(np.equal(predicted, true_labels)[450:900]) >= 0.99
    assert "signature" not in model.terms


def test_scores_full_text_and_classifies_edge_cases_as_non_toxic(spark, trained):
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            EDGE_CASE_TEXTS[-1] + " «GRAK», zorp… Vunk! grak quixblatz zorp",
        ],
    )
    scored_df = with_toxicity(docs.withColumn("score", lit("old")), trained[2])
    assert collect_by_doc_id(scored_df, "predicted") == [0] * len(EDGE_CASE_TEXTS) + [1]
    non_toxic_df = drop_toxic(
        docs.union(docs).withColumn("score", lit("own")), trained[2]
    )
    assert collect_tuples(non_toxic_df, "score") == [("own",)] * 2 * len(
        EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize("texts", [0, 60])
def test_classifier_trains_from_general_voters_without_labels(spark, texts):
    toxic_suffix = " Shut up, you stupid idiot."
    corpus = [
        generate_prose(i) + (toxic_suffix if i % 6 == 0 else "") for i in range(texts)
    ]
    model = fit_toxicity(make_documents(spark, corpus), make_labels(spark, []))
    assert collect_by_doc_id(
        with_toxicity(
            make_documents(
                spark, [generate_prose("a"), generate_prose("a") + toxic_suffix]
            ),
            model,
        ),
        "predicted",
    ) == [0, 1]


def test_voters_match_whole_words_stems_and_phrases(spark):
    voters = [
        Lexicon("word", ["ass"]),
        Lexicon("stem", ["idio*"]),
        Lexicon("dense", ["x"], hits=2, share=0.5),
    ]
    texts = ["a classic", "ASS!", "idiotic", "x x y", "x x y y y", "I hope you die"]
    threat_voters = [voter for voter in GENERAL_VOTERS if voter.name == "threat"]
    votes_df = make_documents(spark, texts).withColumn(
        "ballot", vote_bitmask(col("text"), voters + threat_voters)
    )
    assert collect_by_doc_id(votes_df, "ballot") == [0, 1, 2, 4, 0, 8]


def test_label_model_recovers_accuracies_and_voter_correlation_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(50_000) < 0.2
    vote_probs = np.where(
        true_labels[:, None], [0.9, 0.7, 0.6, 0.5, 0.6], [0.02, 0.05, 0.01, 0.03, 0.2]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)]
    ).astype(int)

    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(vote_patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        (votes == true_labels[:, None]).mean(axis=0), abs=0.01
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    correlated_posterior, independent_posterior = model.posteriors(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.05 and independent_posterior > 0.8


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = collect_tuples(scored_df.filter("held_out"), "toxic", "predicted")
    assert np.mean([toxic == predicted for toxic, predicted in held_out]) >= 0.95
    assert np.mean([predicted for toxic, predicted in held_out if toxic]) > 0.5
