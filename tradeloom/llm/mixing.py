"""Resample a corpus to target domain weights, using soft domain membership.

A document with t tokens, posteriors p and sampling rate r adds r * t * p to the domains' expected
token totals. The rates minimise the squared error between those totals and the targets, each
relative to the domain's size, subject to r >= 0 and an optional `max_rate`.

Rates are fitted by accelerated projected gradient descent, starting at r = 1. Each step is a single
aggregation over all documents that returns one value per domain. A document's gradient is the dot
product of its posteriors and a vector shared by all documents, so the history of these vectors is
the full optimiser state. Replaying it gives any document's rate without storing or joining rates.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import inf

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.domains import DomainClassifier
from tradeloom.llm.rows import unique_column_name, text_or_empty, with_struct_fields
from tradeloom.sources.scratch import materialize


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with target and expected token counts for each classifier domain.

    Each entry in `steps` holds the momentum followed by one gradient component per domain.
    """

    classifier: DomainClassifier
    max_rate: float
    steps: list[list[float]]
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: int | None = None,
    max_rate: float = inf,
    tolerance: float = 1e-4,
    max_steps: int = 500,
) -> Mixture:
    """Fit sampling rates that split `total_tokens` (default: the corpus size) across the domains.

    Weights are normalised to sum to 1 over the classifier's domains; if it has none, all rates are
    1. If the targets are infeasible, the closest mixture is returned, as shown by `expected_tokens`.
    The fit converges when a step changes no domain's total by more than `tolerance` times its size,
    and raises RuntimeError if that takes more than `max_steps`. Duplicate rows are all counted.
    """
    domains = classifier.domains
    target_weights = np.array([weights.get(domain, 0.0) for domain in domains], float)
    if not domains:
        return Mixture(classifier, max_rate, [], {}, {})
    if target_weights.min() < 0 or not target_weights.any():
        raise ValueError("weights must not be negative, and one must be positive")
    memberships = materialize(
        docs.select(classifier.membership().alias("of")).select("of.*")
    )

    def compute_totals(steps: list[list[float]]) -> np.ndarray:
        sampled_tokens = F.col("n_tokens") * _sampling_rate(
            F.col("posteriors"), steps, max_rate
        )
        weighted = memberships.select("posteriors", sampled_tokens.alias("used"))
        sums = [
            F.sum(F.col("used") * F.col("posteriors")[i]) for i in range(len(domains))
        ]
        return np.array([total or 0.0 for total in weighted.agg(*sums).first()])

    steps: list[list[float]] = []
    totals = prev_totals = compute_totals(steps)
    targets = (
        target_weights
        / target_weights.sum()
        * (totals.sum() if total_tokens is None else total_tokens)
    )
    # Scaling by domain size makes the gradient's Lipschitz constant 1, so the step size is 1.
    domain_sizes = np.maximum(totals, 1.0)
    steps_since_restart = 0
    while len(steps) < max_steps:
        momentum = steps_since_restart / (steps_since_restart + 3)
        gradient = (totals + momentum * (totals - prev_totals) - targets) / domain_sizes
        steps.append([momentum, *gradient.tolist()])
        prev_totals, totals = totals, compute_totals(steps)
        converged = (np.abs(totals - prev_totals) <= tolerance * domain_sizes).all()
        if converged and not momentum:
            by_domain = (
                dict(zip(domains, tokens.tolist())) for tokens in (targets, totals)
            )
            return Mixture(classifier, max_rate, steps, *by_domain)
        steps_since_restart = (
            0
            if converged or gradient @ (totals - prev_totals) > 0
            else steps_since_restart + 1
        )
    raise RuntimeError(f"the rates did not settle in {max_steps} steps")


def validate_mixture_targets(mixture: Mixture, tolerance: float = 0.005) -> Mixture:
    """Return the mixture, or raise if a domain is off target by over `tolerance` of total tokens."""
    max_deviation = tolerance * sum(mixture.target_tokens.values())
    violations = [
        f"{domain} gets {mixture.expected_tokens[domain]:.0f} tokens instead of {target:.0f}"
        for domain, target in mixture.target_tokens.items()
        if abs(mixture.expected_tokens[domain] - target) > max_deviation
    ]
    if violations:
        raise ValueError(f"the mixture misses its weights: {'; '.join(violations)}")
    return mixture


def assign_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add `n_tokens`, `posteriors`, `rate` and the sampled integer number of `copies` to each row.

    The rate is stochastically rounded using a hash of the ID and text, so the result is identical
    across runs and for duplicate rows. A null or empty text has no tokens, and its rate is computed
    from the domain priors.
    """
    result = with_struct_fields(docs, mixture.classifier.membership())
    result = result.withColumn(
        "rate", _sampling_rate(F.col("posteriors"), mixture.steps, mixture.max_rate)
    )
    return result.withColumn("copies", _stochastic_round(F.col("rate"), seed))


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Emit each row unchanged `copies` times, as sampled by `assign_rates`. Requires no shuffle."""
    temp_col = unique_column_name(docs, "drawn")
    rate = _sampling_rate(
        F.col(temp_col)["posteriors"], mixture.steps, mixture.max_rate
    )
    classified = docs.withColumn(temp_col, mixture.classifier.membership())
    copies = F.explode(F.array_repeat(F.lit(0), _stochastic_round(rate, seed)))
    return classified.withColumn(temp_col, copies).drop(temp_col)


def _sampling_rate(
    posteriors: Column, steps: list[list[float]], max_rate: float
) -> Column:
    """Replay the gradient steps for one document. The accumulator is [current rate, previous rate]."""

    def apply_step(rates: Column, step: Column) -> Column:
        gradient_terms = F.transform(
            posteriors, lambda posterior, i: posterior * step[i + 1]
        )
        lookahead = rates[0] + step[0] * (rates[0] - rates[1])
        updated = F.aggregate(gradient_terms, lookahead, lambda rate, term: rate - term)
        return F.array(
            F.least(F.greatest(updated, F.lit(0.0)), F.lit(float(max_rate))), rates[0]
        )

    history = F.from_json(F.lit(str(steps)), "array<array<double>>")
    return F.aggregate(history, F.array(F.lit(1.0), F.lit(1.0)), apply_step)[0]


def _stochastic_round(rate: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 24)
        / 2.0**40
    )
    return F.floor(rate + uniform).cast("int")
