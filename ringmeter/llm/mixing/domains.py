"""A classifier that predicts a text's domain probabilities, trained on a labelled table.

The model is naive Bayes over hashed word features, which is overconfident because words are not independent.
To calibrate it, scores are divided by the square root of the word count and scaled to fit a 20% holdout set.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod

from ringmeter.llm.batches import (
    matrix_to_list_array,
    slice_batches,
    struct_array,
    make_text_udf,
)
from ringmeter.llm.frames import sample_labels, text_or_empty, with_texts
from ringmeter.llm.words import TokenizedTexts, split_words
from ringmeter.sources.scratch import scratch_tables

MAX_DOMAINS = 256
_NUM_FEATURES = 2**15
_SMOOTHING_PSEUDOCOUNT = 2_000
_CALIBRATION_SCALES = np.geomspace(0.01, 10, 61)


def _hash_features(words: TokenizedTexts) -> np.ndarray:
    return (words.hashes() % np.uint64(_NUM_FEATURES)).astype(np.int32)[words.codes]


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


@dataclass(frozen=True)
class DomainModel:
    """A naive Bayes model holding each domain's log prior and per-feature log-likelihood ratios."""

    domains: Sequence[str]
    log_priors: np.ndarray
    word_evidence: np.ndarray
    scale: float = 1.0

    def evidence(self, words: TokenizedTexts) -> np.ndarray:
        """Return length-normalised scores before applying ``scale``, one row per text and one column per domain."""
        features = _hash_features(words)
        word_counts = words.counts()
        scores = np.zeros((len(word_counts), len(self.domains)))
        for domain_idx, log_ratios in enumerate(self.word_evidence):
            starts = words.bounds[:-1][word_counts > 0]
            scores[word_counts > 0, domain_idx] = np.add.reduceat(
                log_ratios[features], starts, dtype=float
            )
        return scores / np.sqrt(np.maximum(word_counts, 1))[:, None]

    def membership(self, text: Column) -> Column:
        """Return a struct of the text's word count, as ``tokens``, and its ``posteriors`` in domain order."""

        def predict(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            posteriors = np.exp(
                _log_softmax(self.log_priors + self.scale * self.evidence(words))
            )
            return struct_array(
                tokens=words.counts(), posteriors=matrix_to_list_array(posteriors)
            )

        return make_text_udf(predict, "tokens long, posteriors array<double>")(text)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        counts = np.bincount(
            batch["row"].to_numpy()[words.owners()] * _NUM_FEATURES
            + _hash_features(words)
        )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )


def _log_likelihood_ratios(counts: np.ndarray) -> np.ndarray:
    """Return log ratios of per-domain to overall word frequencies, smoothing toward the overall frequencies."""
    overall = (counts.sum(axis=0) + 1) / (counts.sum() + _NUM_FEATURES)
    smoothed = (counts + _SMOOTHING_PSEUDOCOUNT * overall) / (
        counts.sum(axis=1, keepdims=True) + _SMOOTHING_PSEUDOCOUNT
    )
    return np.log(smoothed / overall).astype(np.float32)


def _fit_calibration_scale(model: DomainModel, holdout: DataFrame) -> float:
    score_udf = make_text_udf(
        lambda texts: matrix_to_list_array(model.evidence(split_words(texts))),
        "array<double>",
    )
    table = (
        holdout.select("id", "domain", score_udf(col("text")).alias("evidence"))
        .toArrow()
        .sort_by("id")
    )
    if not table.num_rows:
        return model.scale
    scores = np.array(table["evidence"].to_pylist())
    labels = table["domain"].to_numpy()
    log_likelihoods = [
        _log_softmax(model.log_priors + scale * scores)[
            np.arange(len(labels)), labels
        ].sum()
        for scale in _CALIBRATION_SCALES
    ]
    return float(_CALIBRATION_SCALES[np.argmax(log_likelihoods)])


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 10_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "domain",
) -> DomainModel:
    """Train a classifier on up to ``sample_size`` documents labelled with a domain, such as source or language.

    Labels that are null or have no matching document are ignored. If none remain, the model has no domains.
    """
    texts = docs.select(
        col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("string").alias("label")
    )
    with scratch_tables(docs.sparkSession) as materialise:
        sample = materialise(
            with_texts(sample_labels(texts, labels, sample_size), texts)
        )
        doc_counts = dict(sorted(sample.groupBy("label").count().collect()))
        if len(doc_counts) > MAX_DOMAINS:
            raise ValueError(
                f"there may be at most {MAX_DOMAINS} domains, got {len(doc_counts)}"
            )
        domains = list(doc_counts)
        log_priors = np.log(
            np.array([*doc_counts.values()]) / max(1, sum(doc_counts.values()))
        )

        domain_idx = (
            array_position(lit(domains).cast("array<string>"), col("label")) - 1
        )
        sample = sample.withColumns(
            {"domain": domain_idx, "held_out": pmod(F.hash("id"), lit(5)) == 0}
        )
        inputs = sample.selectExpr("text", "2 * domain + int(held_out) AS row")
        sparse_counts = (
            inputs.mapInArrow(_count_features, "cell long, count long")
            .groupBy("cell")
            .sum("count")
            .toArrow()
        )
        counts = np.zeros((len(domains), 2, _NUM_FEATURES))
        counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()

        uncalibrated_model = DomainModel(
            domains, log_priors, _log_likelihood_ratios(counts[:, 0])
        )
        scale = _fit_calibration_scale(uncalibrated_model, sample.filter("held_out"))
    return replace(
        uncalibrated_model,
        word_evidence=_log_likelihood_ratios(counts.sum(axis=1)),
        scale=scale,
    )
