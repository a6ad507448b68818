"""Queries that fit a model to the trade data."""

from pyspark.sql import DataFrame, SparkSession

from tradeloom.classifications import HS92, SITC2
from tradeloom.models import gravity, opportunities, outlook
from tradeloom.models.clusters import cluster_export_profiles
from tradeloom.models.conversion_weights import apply_weights, learn_weights
from tradeloom.operators.extraction import extract
from tradeloom.queries import derived
from tradeloom.queries.indicators import revealed_advantage
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import create_scratch_outputs


def gravity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Compare bilateral trade with gravity model predictions from country size and continent."""
    inputs = Inputs(spark, folder)
    return gravity.gravity_model(derived.stored_fact(inputs, "yrp"), inputs.countries())


def learned_conversion_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Publish SITC2-to-HS92 heading weights learned from trade reported in both classifications."""
    return _publish_weights(Inputs(spark, folder))


def convert_sitc2_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate SITC2 trade to HS92 headings using the learned weights."""
    inputs = Inputs(spark, folder)
    return apply_weights(
        extract(inputs.raw(SITC2.name), SITC2.name), _publish_weights(inputs)
    )


def _publish_weights(inputs: Inputs) -> DataFrame:
    weights_df = learn_weights(
        inputs.raw(HS92.name), inputs.raw(SITC2.name), inputs.correlation()
    )
    return (
        create_scratch_outputs(inputs.spark)
        .conversion_weights()
        .write(weights_df)
        .read()
    )


def export_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual 2020 exports per country and heading."""
    return outlook.export_forecast(derived.stored_fact(Inputs(spark, folder), "yrc"))


def export_exit_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 2020 exit probability and actual outcome for each 2019 export relationship."""
    return outlook.export_exit_risk(derived.stored_fact(Inputs(spark, folder), "yrpc"))


def export_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's ten most likely new specialisations as of 2015, with their outcomes."""
    return opportunities.export_opportunities(revealed_advantage(spark, folder))


def export_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group country-years into eight clusters by export composition."""
    return cluster_export_profiles(
        derived.stored_fact(Inputs(spark, folder), "yr_communities")
    )
