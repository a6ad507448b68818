"""Country fitness and product complexity (Tacchella et al., 2012)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.networks.pieces import MAX_TASK_LINKS, split_by_size
from tradeloom.operators.frames import union_with_label
from tradeloom.schemas import CODE, FILING_KEYS
from tradeloom.sources.scratch import materialize

_NODE_KEYS = ["year", "kind", "code"]
_SCORES_SCHEMA = "year int, kind string, code string, link_count long, score double"


def fitness_and_complexity(
    specializations: DataFrame,
    iterations: int = 20,
    max_task_links: int = MAX_TASK_LINKS,
) -> DataFrame:
    """Score countries and products per year from the headings where each country has an advantage.

    A country's fitness is the sum of its products' complexities; a product's complexity is bounded
    by its least fit exporter. Scores are normalized to a mean of 1 per year and `kind`. Years with
    up to `max_task_links` edges are processed in memory after one shuffle. Larger ones use
    iterative joins, with the same result.
    """

    def score_year(links: pd.DataFrame) -> pd.DataFrame:
        return _score_in_memory(links, iterations)

    small, large = split_by_size(
        specializations.select(*FILING_KEYS, CODE), ["year"], max_task_links
    )
    scores = small.groupBy("year").applyInPandas(score_year, _SCORES_SCHEMA)
    return (
        scores
        if large is None
        else scores.unionByName(_score_by_joins(large, iterations))
    )


def _score_in_memory(links: pd.DataFrame, iterations: int) -> pd.DataFrame:
    country_idx, countries = pd.factorize(links["reporter_iso"])
    product_idx, products = pd.factorize(links[CODE])
    fitness = np.ones(len(countries))
    complexity = np.ones(len(products))
    for _ in range(iterations):
        fitness, complexity = (
            np.bincount(country_idx, complexity[product_idx]),
            1 / np.bincount(product_idx, 1 / fitness[country_idx]),
        )
        fitness = fitness / fitness.mean()
        complexity = complexity / complexity.mean()
    return pd.DataFrame(
        {
            "year": links["year"].iloc[0],
            "kind": ["country"] * len(countries) + ["product"] * len(products),
            "code": [*countries, *products],
            "link_count": np.concatenate(
                [np.bincount(country_idx), np.bincount(product_idx)]
            ),
            "score": np.concatenate([fitness, complexity]),
        }
    )


def _score_by_joins(links: DataFrame, iterations: int) -> DataFrame:
    columns = ("year", "code", "other_kind", "other_code")
    neighbours = union_with_label(
        {
            "country": links.select(
                "year", "reporter_iso", F.lit("product"), CODE
            ).toDF(*columns),
            "product": links.select(
                "year", CODE, F.lit("country"), "reporter_iso"
            ).toDF(*columns),
        },
        "kind",
    )
    link_count = F.count("*").alias("link_count")
    score = F.col("score")
    updated_score = F.when(F.col("kind") == "country", F.sum(score)).otherwise(
        1 / F.sum(1 / score)
    )
    join_keys = ["year", "other_kind", "other_code"]

    scores = neighbours.groupBy(*_NODE_KEYS).agg(link_count, F.lit(1.0).alias("score"))
    for _ in range(iterations):
        neighbour_scores = neighbours.join(
            scores.select(*_NODE_KEYS, score).toDF(*join_keys, "score"), join_keys
        )
        raw_scores = materialize(
            neighbour_scores.groupBy(*_NODE_KEYS).agg(
                link_count, updated_score.alias("score")
            )
        )
        means = raw_scores.groupBy("year", "kind").agg(F.avg(score).alias("mean"))
        normalized = (score / F.col("mean")).alias("score")
        scores = raw_scores.join(means, ["year", "kind"]).select(
            *_NODE_KEYS, "link_count", normalized
        )
    return scores
