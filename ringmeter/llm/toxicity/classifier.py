"""A linear toxicity classifier, trained on soft labels from the label model.

1. Toxic terms mined from the labelled texts provide corpus-specific voters in addition to the general ones.
2. The voters are applied to all texts, and the label model is fitted to the vote pattern counts.
3. Its posteriors label a larger sample, from which the classifier learns its terms and weights, including
   terms that no voter covers. The classifier is never trained directly on ground-truth labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    sort_array,
)

from ringmeter.llm.batches import list_array, struct_array, make_text_udf
from ringmeter.llm.dedup.sketches import band_keys, shingle_sets
from ringmeter.llm.frames import (
    sample_by_hash,
    sample_labels,
    text_or_empty,
    with_texts,
)
from ringmeter.llm.toxicity.label_model import LabelModel, fit_label_model, unpack_votes
from ringmeter.llm.toxicity.terms import select_toxic_terms, lookup_term_indices
from ringmeter.llm.toxicity.voters import (
    GENERAL_VOTERS,
    Voter,
    vote_bitmask,
    build_lexicon_voters,
    lexicon_terms,
)
from ringmeter.llm.words import tokenize_words
from ringmeter.sources.scratch import scratch_tables

THRESHOLD = 0.5

# Initial weights for the intercept, match count and text length. Two matches are enough to predict toxic.
_INITIAL_WEIGHTS = (-6.0, 5.0, 0.0)
_SHARED_PENALTY, _TERM_PENALTY = 0.05, 1.0
_TYPICAL_WORD_COUNT = 300
_NEWTON_STEPS, _INNER_STEPS = 30, 40
_COPY_KEYS, _COPY_KEYS_SHARED = 16, 6


class _Features(NamedTuple):
    """A sparse feature matrix in COO format, with one row per text and one column per weight."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, matches: pa.StructArray, n_terms: int) -> "_Features":
        """Build the features: intercept, sqrt(match count), log length, and term counts / sqrt(match count)."""
        n_texts = len(matches)
        term_indices = matches.field("terms")
        text_indices = term_indices.value_parent_indices().to_numpy()
        sqrt_matches = np.sqrt(term_indices.value_lengths().to_numpy())
        log_length = np.log1p(matches.field("n_words").to_numpy() / _TYPICAL_WORD_COUNT)
        n_shared = len(_INITIAL_WEIGHTS)
        return cls(
            np.concatenate([np.tile(np.arange(n_texts), n_shared), text_indices]),
            np.concatenate(
                [
                    np.repeat(np.arange(n_shared), n_texts),
                    n_shared + term_indices.flatten().to_numpy(),
                ]
            ),
            np.concatenate(
                [
                    np.ones(n_texts),
                    sqrt_matches,
                    log_length,
                    1 / sqrt_matches[text_indices],
                ]
            ),
            (n_texts, n_shared + n_terms),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_values[self.rows], self.shape[1]
        )


def _match_terms(texts: pa.Array, terms: Sequence[str]) -> pa.StructArray:
    """Return each text's ``n_words`` and, for each matching word, the index of its most specific term."""
    words = tokenize_words(texts)
    indices_by_kind = lookup_term_indices(words.distinct, terms)
    indices = np.choose(
        (indices_by_kind < len(terms)).argmax(axis=0), indices_by_kind
    ).astype(np.int32)[words.codes]
    match_positions = np.flatnonzero(indices < len(terms))
    match_counts = np.diff(np.searchsorted(match_positions, words.bounds))
    return struct_array(
        n_words=words.counts(), terms=list_array(indices[match_positions], match_counts)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic_regression(
    features: _Features, targets: np.ndarray, sample_weight: np.ndarray
) -> np.ndarray:
    """Fit an L2-regularised logistic regression to soft targets using Newton-CG (conjugate gradient)."""
    n_terms = features.shape[1] - len(_INITIAL_WEIGHTS)
    initial = np.append(_INITIAL_WEIGHTS, np.zeros(n_terms))
    penalty = np.repeat(
        [_SHARED_PENALTY, _TERM_PENALTY], [len(_INITIAL_WEIGHTS), n_terms]
    )

    def loss(weights: np.ndarray) -> float:
        log_odds = features.times(weights)
        return (
            sample_weight @ (np.logaddexp(0, log_odds) - targets * log_odds)
            + penalty @ (weights - initial) ** 2 / 2
        )

    weights = initial
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features.times(weights))
        curvature = sample_weight * scores * (1 - scores)
        residual = features.transposed_times(
            sample_weight * (targets - scores)
        ) - penalty * (weights - initial)
        step, direction = np.zeros_like(weights), residual
        for _ in range(_INNER_STEPS):
            if (squared_norm := residual @ residual) < 1e-12:
                break
            hessian_product = (
                features.transposed_times(curvature * features.times(direction))
                + penalty * direction
            )
            step_size = squared_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + (residual @ residual) / squared_norm * direction
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-5:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """The classifier's terms and weights. The voters and label model used in training are kept for inspection."""

    terms: Sequence[str]
    weights: np.ndarray
    voters: Sequence[Voter]
    label_model: LabelModel

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic, based only on the text itself."""
        terms, weights = self.terms, self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    _Features.of(_match_terms(texts, terms), len(terms)).times(weights)
                )
            )

        return make_text_udf(score_batch, "double")(text)


def _near_duplicate_weights(sample: DataFrame) -> DataFrame:
    """Return a ``weight`` per ID of about 1 / near-duplicate group size, so that each group counts once."""
    band_keys_udf = make_text_udf(
        lambda texts: band_keys(shingle_sets(texts, 5), _COPY_KEYS, 1), "array<long>"
    )
    buckets = sample.select(
        "id", explode_outer(band_keys_udf(col("text"))).alias("key")
    )
    bucket_sizes = buckets.withColumn(
        "texts", count("*").over(Window.partitionBy("key"))
    )
    sizes_desc = sort_array(collect_list("texts"), asc=False)
    group_size = coalesce(get(sizes_desc, _COPY_KEYS_SHARED - 1), F.max("texts"))
    return bucket_sizes.groupBy("id").agg((1 / group_size).alias("weight"))


def _train_label_model(
    votes: DataFrame, gold_labels: DataFrame, n_voters: int
) -> LabelModel:
    pattern_counts = (
        votes.join(broadcast(gold_labels), "id", "left")
        .groupBy("ballot", "label")
        .count()
        .toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    bitmasks, labels, counts = (
        pattern_counts[name].to_numpy() for name in ("ballot", "label", "count")
    )
    return fit_label_model(
        unpack_votes(bitmasks, n_voters), counts, labels.astype(float)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = GENERAL_VOTERS,
    sample_size: int = 12_000,
    max_terms: int = 2_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on a corpus, given binary labels for any subset of it.

    The label model is fitted on all documents. Terms and weights are learned from up to ``sample_size`` labelled
    documents plus as many sampled from the full corpus. Null and unmatched labels are ignored, and conflicting
    labels resolve to 1. If there are no labels, the general voters are the only source of supervision.
    """
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    labels = labels.select(
        col(id_column).alias("id"), (col(label_column).cast("int") > 0).alias("label")
    )
    with scratch_tables(docs.sparkSession) as materialize:
        gold_labels = materialize(
            sample_labels(texts, labels, sample_size).withColumn(
                "label", col("label").cast("double")
            )
        )
        sampled_ids = (
            sample_by_hash(texts.select("id").dropna(), sample_size)
            .distinct()
            .join(gold_labels, "id", "full")
        )
        sample = materialize(with_texts(sampled_ids, texts))
        sample = sample.join(
            broadcast(materialize(_near_duplicate_weights(sample))), "id"
        )

        voters = [
            *voters,
            *build_lexicon_voters(
                select_toxic_terms(sample.dropna(subset="label"), max_terms)
            ),
        ]
        votes = vote_bitmask(col("text"), voters)
        label_model = _train_label_model(
            texts.select("id", votes.alias("ballot")), gold_labels, len(voters)
        )

        @arrow_udf("double")
        def posterior_udf(bitmasks: pa.Array) -> pa.Array:
            return pa.array(
                label_model.posteriors(unpack_votes(bitmasks.to_numpy(), len(voters)))
            )

        examples = materialize(sample.withColumn("label", posterior_udf(votes)))
        terms = list(
            dict.fromkeys(
                [*select_toxic_terms(examples, max_terms), *lexicon_terms(voters)]
            )
        )
        match_udf = make_text_udf(
            lambda batch: _match_terms(batch, terms), "n_words long, terms array<int>"
        )
        table = (
            examples.select(
                "id", "label", "weight", match_udf(col("text")).alias("hits")
            )
            .toArrow()
            .sort_by("id")
        )

    features = _Features.of(table["hits"].combine_chunks(), len(terms))
    weights = _fit_logistic_regression(
        features, table["label"].to_numpy(), table["weight"].to_numpy()
    )
    return ToxicityModel(terms, weights, voters, label_model)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` and ``predicted`` to every row, without a shuffle. Null text is scored as an empty string."""
    scored = docs.withColumn("score", model.score(text_or_empty(text_column)))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving the schema unchanged."""
    return docs.filter(model.score(text_or_empty(text_column)) < THRESHOLD)
