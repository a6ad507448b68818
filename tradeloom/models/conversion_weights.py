"""Learn weights that allocate each SITC2 code to its HS92 headings, from trade reported in both.

An observation is a flow, year, reporter and partner present in both sources. The weights minimise
the squared error of predicting each observation's HS92 heading totals from its SITC2 totals. That
error depends on the data only through sums of cross products, which Spark aggregates. The remaining
problem is no larger than the conversion table, and decomposes into connected components of codes
that share headings.
"""

from collections.abc import Collection
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.classifications import (
    CATCH_ALL_HEADING,
    HEADING_DIGITS,
    HS92,
    SERIES_YEARS,
    SITC2,
)
from tradeloom.functions.codes import heading_of
from tradeloom.functions.values import missing_to_zero, total
from tradeloom.networks.components import connected_components
from tradeloom.networks.pieces import MAX_TASK_LINKS, map_group_batches, split_by_size
from tradeloom.operators.conversion import sum_cells
from tradeloom.operators.extraction import extract
from tradeloom.schemas import CODE, CONVERSION_WEIGHTS, FILING_KEYS, VALUE
from tradeloom.sources.scratch import materialize

_OBSERVATION_KEYS = ["trade_flow", *FILING_KEYS, "partner_iso"]
_CROSS_PRODUCTS_SCHEMA = "heading string, sitc2 string, other string, product double"

# The solver stops when the duality gap falls to this fraction of the improvement so far.
_TOLERANCE = 1e-5
# It also stops when the gap falls to this fraction of the input sums, which is just rounding error.
_ROUNDING_TOLERANCE = 1e-14
MAX_STEPS = 20_000


def learn_weights(
    hs92: DataFrame,
    sitc2: DataFrame,
    correlation: DataFrame,
    years: Collection[int] = SERIES_YEARS,
    max_steps: int = MAX_STEPS,
    max_group_terms: int = MAX_TASK_LINKS,
) -> DataFrame:
    """Fit a `weight` for each (`sitc2`, `heading`) pair in `correlation` from the two raw tables.

    A code's weights are non-negative and sum to 1. A code with no data gets uniform weights. The
    job fails if a connected component has more than `max_group_terms` pairs and cross products,
    since it must fit in one task, or if its weights haven't converged after `max_steps`.
    """
    pairs = (
        correlation.select("sitc2", heading_of("hs92").alias("heading"))
        .dropna()
        .distinct()
    )
    products = materialize(_sum_cross_products(hs92, sitc2, pairs, years))

    code = F.concat(F.lit("sitc2:"), "sitc2")
    heading = F.concat(F.lit("hs92:"), "heading")
    components = connected_components(
        products.select(code.alias("a"), heading.alias("b"))
    )
    problems = (
        products.unionByName(pairs, allowMissingColumns=True)
        .withColumn("node", code)
        .join(components, "node")
    )
    problems, oversized = split_by_size(problems, ["component"], max_group_terms)
    if oversized is not None:
        component = oversized.first()["component"]
        raise ValueError(
            f"the codes linked to {component} have more than {max_group_terms} terms"
        )

    def solve(problem: pd.DataFrame) -> pd.DataFrame:
        return _solve_weights(problem, max_steps)

    learned_weights = problems.groupBy("component").applyInPandas(
        solve, CONVERSION_WEIGHTS
    )

    unobserved = pairs.join(products, "sitc2", "left_anti")
    uniform_weights = unobserved.groupBy("sitc2").agg(
        (1 / F.count("*")).alias("weight")
    )
    return learned_weights.unionByName(unobserved.join(uniform_weights, "sitc2"))


def apply_weights(detail: DataFrame, weights: DataFrame) -> DataFrame:
    """Convert SITC2 detail to HS92 headings by weighted allocation instead of a single target.

    Zero-weight headings produce no rows, and codes without weights map to the catch-all heading.
    """
    converted_cols = {
        "aggregate_level": F.lit(HEADING_DIGITS),
        CODE: F.coalesce("heading", F.lit(CATCH_ALL_HEADING)),
        VALUE: missing_to_zero(VALUE) * F.coalesce("weight", F.lit(1)),
    }
    joined = detail.join(
        weights.where(F.col("weight") > 0), F.col(CODE) == F.col("sitc2"), "left"
    )
    return sum_cells(joined.withColumns(converted_cols))


def _sum_cross_products(
    hs92: DataFrame, sitc2: DataFrame, pairs: DataFrame, years: Collection[int]
) -> DataFrame:
    """Sum each code's cross products with each `other` code over observations, per heading.

    A null `other` marks the cross product with the target.
    """
    years = [year for year in years if year >= HS92.first_year]
    targets = materialize(
        extract(hs92, HS92.name, years)
        .groupBy(*_OBSERVATION_KEYS, heading_of(CODE).alias("heading"))
        .agg(total(VALUE).cast("double").alias("target"))
    )
    observations = (
        extract(sitc2, SITC2.name, years)
        .groupBy(*_OBSERVATION_KEYS, F.col(CODE).alias("sitc2"))
        .agg(total(VALUE).cast("double").alias("value"))
        .join(
            targets.select(*_OBSERVATION_KEYS).distinct(),
            _OBSERVATION_KEYS,
            "left_semi",
        )
        .join(pairs, "sitc2")
        .join(targets, [*_OBSERVATION_KEYS, "heading"], "left")
        .fillna({"target": 0})
    )
    partial_sums = map_group_batches(
        observations,
        ["heading", *_OBSERVATION_KEYS],
        _compute_cross_products,
        _CROSS_PRODUCTS_SCHEMA,
    )
    return partial_sums.groupBy("heading", "sitc2", "other").agg(
        F.sum("product").alias("product")
    )


def _compute_cross_products(observations: pd.DataFrame) -> pd.DataFrame:
    """Compute `X'X` and `X'y` for each heading's observation-by-code matrix X and targets y."""
    obs_ids = observations.groupby(_OBSERVATION_KEYS, sort=False).ngroup().to_numpy()
    sitc2, value, target = (
        observations[name].to_numpy() for name in ("sitc2", "value", "target")
    )
    entries = []
    for heading, idx in observations.groupby("heading").indices.items():
        (row, unique_obs), (column, codes) = pd.factorize(obs_ids[idx]), pd.factorize(
            sitc2[idx]
        )
        matrix = np.zeros((len(unique_obs), len(codes) + 1))
        matrix[row, column], matrix[row, -1] = value[idx], target[idx]
        products = matrix[:, :-1].T @ matrix
        i, j = np.nonzero(products)
        entries += zip(
            repeat(heading), codes[i], np.append(codes, None)[j], products[i, j]
        )
    return pd.DataFrame(entries, columns=["heading", "sitc2", "other", "product"])


def _solve_weights(problem: pd.DataFrame, max_steps: int) -> pd.DataFrame:
    """Minimise `w'Qw - 2b'w` for one component, given its code-heading pairs and cross products."""
    pairs = problem.loc[problem["product"].isna(), ["sitc2", "heading"]]
    pairs = pairs.sort_values(["sitc2", "heading"])
    index = pd.MultiIndex.from_frame(pairs)
    products = problem.dropna(subset="product")
    rows, cols = (
        index.get_indexer(pd.MultiIndex.from_frame(products[[name, "heading"]]))
        for name in ("sitc2", "other")
    )
    # A product with the target has no `other` pair; its index of -1 selects the appended -1.
    coeffs = products["product"].to_numpy()

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            rows, coeffs * np.append(weights, -1)[cols], minlength=len(pairs)
        )

    code_ids = pd.factorize(pairs["sitc2"])[0]
    code_starts = np.unique(code_ids, return_index=True)[1]

    # Each code has its own step size, kept stable by the Gershgorin bound on the curvature.
    norm = np.zeros(len(code_starts))
    norm[code_ids[rows[rows == cols]]] = np.sqrt(coeffs[rows == cols])
    coupling = np.where(cols < 0, 0, np.abs(coeffs) / norm[code_ids[cols]])
    curvature = norm * np.maximum.reduceat(
        np.bincount(rows, coupling, len(pairs)), code_starts
    )

    uniform = 1 / np.bincount(code_ids)[code_ids]
    noise_floor = _ROUNDING_TOLERANCE * np.abs(coeffs[uniform[rows] < 1]).sum()
    weights, lookahead, momentum = uniform, uniform, 0
    for _ in range(max_steps):
        updated = _project_onto_simplices(
            lookahead - compute_gradient(lookahead) / curvature[code_ids],
            code_ids,
            code_starts,
        )
        gradient = compute_gradient(updated)
        momentum = 0 if gradient @ (updated - weights) > 0 else momentum + 1
        weights, lookahead = updated, updated + momentum / (momentum + 3) * (
            updated - weights
        )
        improvement = (uniform - weights) @ (compute_gradient(uniform) + gradient) / 2
        duality_gap = (
            gradient - np.minimum.reduceat(gradient, code_starts)[code_ids]
        ) @ weights
        if duality_gap <= max(_TOLERANCE * improvement, noise_floor):
            return pairs.assign(weight=weights)
    first_code = pairs["sitc2"].iloc[0]
    raise RuntimeError(
        f"the weights around {first_code} did not converge in {max_steps} steps"
    )


def _project_onto_simplices(
    values: np.ndarray, code_ids: np.ndarray, code_starts: np.ndarray
) -> np.ndarray:
    """Return the nearest non-negative weights that sum to 1 per code (Michelot's algorithm)."""
    values = values - np.maximum.reduceat(values, code_starts)[code_ids]
    active = values > -1
    while True:
        threshold = (np.bincount(code_ids, values * active) - 1) / np.bincount(
            code_ids, active
        )
        still_active = active & (values > threshold[code_ids])
        if (still_active == active).all():
            return np.where(active, values - threshold[code_ids], 0)
        active = still_active
