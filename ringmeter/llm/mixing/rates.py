"""Fit per-document sampling rates so that the expected token count of each domain meets its target.

A document with n tokens, posteriors p and rate r adds r * n * p to the domain totals. Projected gradient
descent minimises the squared error between totals and targets, with each rate clipped between 0 and a maximum.
Residuals are weighted by the inverse of the posteriors' second-moment matrix, so a step size of 1 is safe and
overlapping domains do not slow convergence. If clipping reduces a step's effect, the next step size increases.

Rates are computed on the executors. Each step collects one total per domain and sends back one update per domain,
so the fitted mixture is just the list of steps, and any document's rate can be derived from its own posteriors.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    explode,
    floor,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from ringmeter.llm.frames import text_or_empty, unique_column_name, with_struct_fields
from ringmeter.llm.mixing.domains import DomainModel

log = logging.getLogger(__name__)

# Ridge term, as a fraction of total tokens. Prevents very rare domains from causing huge steps.
_RIDGE = 1e-4
_MAX_STEP_SIZE = 64.0
_DRAW_RANGE = 2**53


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: the initial rate ``start``, the gradient ``steps`` to apply, and per-domain token totals."""

    start: float
    max_rate: float
    steps: Sequence[np.ndarray]
    target_tokens: Mapping[str, float]
    expected_tokens: Mapping[str, float]

    def rate(self, membership: Column) -> Column:
        """Return a document's expected number of copies, given a struct with its ``posteriors``.

        If the classifier's output is passed directly, both UDFs run in the same Python worker.
        """

        @arrow_udf("double")
        def apply_steps(batch: pa.Array) -> pa.Array:
            rates = np.full(len(batch), self.start)
            posteriors = batch.field("posteriors").flatten().to_numpy()
            for step in self.steps:
                rates = np.clip(
                    rates - (posteriors.reshape(-1, len(step)) * step).sum(axis=1),
                    0,
                    self.max_rate,
                )
            return pa.array(rates)

        return apply_steps(membership)


def with_domain_posteriors(
    docs: DataFrame, model: DomainModel, text_column: str = "text"
) -> DataFrame:
    """Add ``tokens`` (the word count) and ``posteriors``. Null or empty texts get 0 tokens and the priors."""
    return with_struct_fields(docs, model.membership(text_or_empty(text_column)))


def _compute_moments(
    memberships: DataFrame, num_domains: int
) -> tuple[float, np.ndarray]:
    """Return the total token count and the token-weighted sums of pairwise posterior products."""
    exploded = memberships.select("tokens", "posteriors", posexplode("posteriors"))
    agg_exprs = [
        F.sum(col("tokens") * col("col") * col("posteriors")[i])
        for i in range(num_domains)
    ]
    moments = np.zeros((num_domains, num_domains))
    for domain_idx, *sums in (
        exploded.groupBy("pos").agg(*agg_exprs).collect() if num_domains else ()
    ):
        moments[domain_idx] = sums
    return float(moments.sum().round()), moments


def _expected_token_totals(
    memberships: DataFrame, mixture: Mixture, num_domains: int
) -> np.ndarray:
    rates = memberships.withColumn("rate", mixture.rate(struct("posteriors")))
    return np.array(
        rates.selectExpr(
            *(f"sum(rate * tokens * posteriors[{i}])" for i in range(num_domains))
        ).first()
    )


def fit_mixture(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    volume: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-3,
    max_steps: int = 40,
) -> Mixture:
    """Fit sampling rates on a materialised table with ``tokens`` and ``posteriors``, scanning it in full each step.

    The target size is ``volume`` times the corpus token count, split in proportion to ``weights``; a domain with
    no weight has a target of 0. Fitting stops once all totals are within ``tolerance`` of their targets, relative
    to the target size, or stop changing. Infeasible targets are approximated as closely as possible and logged.
    Targets for unknown domains remain unmet.
    """
    if (
        volume <= 0
        or max_rate <= 0
        or min(weights.values(), default=0) < 0
        or not sum(weights.values())
    ):
        raise ValueError(
            "volume and max_rate must be positive, and weights non-negative and not all 0"
        )
    num_tokens, moments = _compute_moments(memberships, len(domains))
    target_tokens = {
        domain: volume * num_tokens * weight / sum(weights.values())
        for domain, weight in weights.items()
    }
    mixture = Mixture(
        float(min(volume, max_rate)),
        max_rate,
        [],
        target_tokens,
        dict.fromkeys(domains, 0.0),
    )
    if not num_tokens:
        return mixture

    targets = np.array([target_tokens.get(domain, 0.0) for domain in domains])
    abs_tol = tolerance * volume * num_tokens
    preconditioner = np.linalg.inv(moments + _RIDGE * num_tokens * np.eye(len(domains)))
    totals = mixture.start * moments.sum(axis=1)
    step_size = 1.0
    for _ in range(max_steps):
        if np.abs(residual := totals - targets).max() <= abs_tol:
            break
        # Round to remove floating-point noise from the nondeterministic order of aggregation across tasks.
        candidate = replace(
            mixture,
            steps=[*mixture.steps, (step_size * preconditioner @ residual).round(9)],
        )
        delta = totals - _expected_token_totals(memberships, candidate, len(domains))
        if np.abs(delta).max() <= abs_tol / 10:
            break
        # The optimal multiplier for this step. A value below 0.5 means the step increased the loss.
        optimal_scale = (delta @ preconditioner @ residual) / (
            delta @ preconditioner @ delta
        )
        if optimal_scale > 0.5:
            mixture, totals = candidate, totals - delta
        step_size = float(np.clip(step_size * optimal_scale, 1, _MAX_STEP_SIZE))

    expected_tokens = dict(zip(domains, totals.tolist()))
    for domain in sorted(target_tokens.keys() | expected_tokens.keys()):
        expected = expected_tokens.get(domain, 0.0)
        target = target_tokens.get(domain, 0.0)
        if abs(expected - target) > abs_tol:
            log.warning(
                "domain %s gets %.0f tokens instead of %.0f", domain, expected, target
            )
    return replace(mixture, expected_tokens=expected_tokens)


def _sample_copy_count(rate: Column, key: Column, seed: int) -> Column:
    """Stochastically round ``rate``, rounding up with probability equal to its fractional part."""
    uniform_draw = pmod(xxhash64(key, lit(seed)), lit(_DRAW_RANGE)) / _DRAW_RANGE
    return floor(rate + uniform_draw).cast("int")


def with_copy_counts(
    memberships: DataFrame, mixture: Mixture, seed: int = 0, id_column: str = "doc_id"
) -> DataFrame:
    """Add each row's ``rate`` and sampled number of ``copies``. Rows with the same id, including null, share a draw."""
    rates = memberships.withColumn("rate", mixture.rate(struct("posteriors")))
    return rates.withColumn(
        "copies", _sample_copy_count(col("rate"), col(id_column), seed)
    )


def resample_documents(
    docs: DataFrame,
    model: DomainModel,
    mixture: Mixture,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Repeat each row by the count ``with_copy_counts`` would assign. Texts are reclassified to avoid a shuffle."""
    rate = mixture.rate(model.membership(text_or_empty(text_column)))
    temp_column = unique_column_name(docs, "copy")
    repeats = array_repeat(
        lit(0), _sample_copy_count(col(temp_column), col(id_column), seed)
    )
    return (
        docs.withColumn(temp_column, rate)
        .withColumn(temp_column, explode(repeats))
        .drop(temp_column)
    )
