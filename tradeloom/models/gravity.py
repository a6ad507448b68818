"""Yearly gravity model of exports based on the trade volume and proximity of two countries."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.totals import fact_totals
from tradeloom.schemas import EXPORTS, FILING_KEYS, IMPORTS
from tradeloom.sources.scratch import materialize

_REGRESSORS = ["constant", "log_supply", "log_demand", "same_continent"]
_VARIABLES = [*_REGRESSORS, "log_exports"]
# Singular values below this fraction of the largest are rounding error from collinear regressors.
_RANK_TOLERANCE = 1e-12


def gravity_model(yrp: DataFrame, countries: DataFrame) -> DataFrame:
    """Estimate each country pair's exports (`expected_usd`) and `performance` (actual / expected).

    Fits a least-squares regression of log exports on the exporter's log total exports, the
    importer's log total imports and a same-continent indicator. Each task uses QR decomposition to
    reduce its observations to five equivalent rows per year, and only those are shuffled. Unlike
    the normal equations, this is numerically stable when regressors are nearly collinear.
    """
    observations = materialize(_build_observations(yrp, countries))
    train_df = observations.withColumn("log_exports", F.ln(EXPORTS)).select(
        "year", *_VARIABLES
    )
    r_factors = train_df.mapInPandas(_triangular_factors, train_df.schema)
    coefficients = r_factors.groupBy("year").applyInPandas(
        _solve_least_squares, "year int, slopes array<double>"
    )

    terms = [F.col("slopes")[i] * F.col(name) for i, name in enumerate(_REGRESSORS)]
    expected = F.exp(sum(terms))
    return observations.join(coefficients, "year").select(
        *FILING_KEYS,
        "partner_iso",
        EXPORTS,
        expected.alias("expected_usd"),
        (F.col(EXPORTS) / expected).alias("performance"),
    )


def _build_observations(yrp: DataFrame, countries: DataFrame) -> DataFrame:
    continents = countries.select(
        F.col("country_iso").alias("reporter_iso"), "continent"
    )
    country_totals = fact_totals(yrp, "yr").join(continents, "reporter_iso", "left")
    exporters = country_totals.select(
        *FILING_KEYS, F.ln(EXPORTS).alias("log_supply"), "continent"
    )
    importers = (
        country_totals.where(F.col(IMPORTS) > 0)
        .select(*FILING_KEYS, F.ln(IMPORTS), "continent")
        .toDF("year", "partner_iso", "log_demand", "partner_continent")
    )
    same_continent = F.when(
        F.col("continent") == F.col("partner_continent"), 1.0
    ).otherwise(0.0)
    return (
        yrp.where(
            (F.col(EXPORTS) > 0) & (F.col("reporter_iso") != F.col("partner_iso"))
        )
        .join(exporters, list(FILING_KEYS))
        .join(importers, ["year", "partner_iso"])
        .withColumns({"constant": F.lit(1.0), "same_continent": same_continent})
        .select(*FILING_KEYS, "partner_iso", EXPORTS, *_REGRESSORS)
    )


def _triangular_factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    factors = {}
    for batch in batches:
        for year, rows in batch.groupby("year"):
            stacked = np.vstack([*factors.get(year, []), rows[_VARIABLES].to_numpy()])
            factors[year] = np.linalg.qr(stacked, mode="r")
    for year, factor in factors.items():
        yield pd.DataFrame(factor, columns=_VARIABLES).assign(year=year)


def _solve_least_squares(rows: pd.DataFrame) -> pd.DataFrame:
    coefficients = np.linalg.lstsq(
        rows[_REGRESSORS], rows["log_exports"], _RANK_TOLERANCE
    )[0]
    return pd.DataFrame({"year": [rows["year"].iloc[0]], "slopes": [coefficients]})
