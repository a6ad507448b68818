"""Reconcile exporter and importer reports into a single value per trade flow.

Import values include freight and insurance and export values do not, so imports are first deflated
by the year's median markup. Where both sides reported, each value is weighted by the inverse of
that country's reporting error relative to its partners.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.values import zero_to_missing
from tradeloom.indicators.bilateral import mirrored_flows
from tradeloom.operators.medians import exact_median
from tradeloom.schemas import CODE
from tradeloom.sources.scratch import materialize

_ROLES = ("exporter", "importer")
_REPORTED_VALUE_COLUMNS = ("exported_usd", "imported_usd")


def reconcile_mirrors(yrpc: DataFrame) -> DataFrame:
    """Return each flow's two reported values (null if missing), `markup` and `reconciled_usd`.

    The markup is the yearly median ratio of imports to exports among flows that both sides reported,
    or 1 if there are none. A country's error as an exporter or importer is the mean squared log
    ratio of its matched flows after removing the markup.
    """
    zero_to_null_exprs = {
        name: zero_to_missing(name) for name in _REPORTED_VALUE_COLUMNS
    }
    flows_df = materialize(mirrored_flows(yrpc).withColumns(zero_to_null_exprs))
    exported, imported = map(F.col, _REPORTED_VALUE_COLUMNS)
    markups_df = exact_median(flows_df, ["year"], imported / exported).toDF(
        "year", "markup"
    )
    flows_df = flows_df.join(materialize(markups_df), "year", "left").fillna(
        {"markup": 1.0}
    )

    adjusted_imports = imported / F.col("markup")
    squared_log_error = F.ln(adjusted_imports / exported) ** 2
    role_cols = [F.col(f"{role}_iso").alias(role) for role in _ROLES]
    errors_df = materialize(
        flows_df.withColumn("gap", squared_log_error)
        .dropna(subset="gap")
        .unpivot(["year", "gap"], role_cols, "role", "country")
        .groupBy("role", "year", "country")
        .agg(F.avg("gap"))
    )
    for role in _ROLES:
        role_errors_df = errors_df.where(F.col("role") == role).drop("role")
        join_keys = ["year", f"{role}_iso"]
        flows_df = flows_df.join(
            role_errors_df.toDF(*join_keys, f"{role}_error"), join_keys, "left"
        )

    reconciled = F.coalesce(
        _weighted_mirror_average(exported, adjusted_imports), exported, adjusted_imports
    ).alias("reconciled_usd")
    return flows_df.select(
        "year",
        "exporter_iso",
        "importer_iso",
        CODE,
        *_REPORTED_VALUE_COLUMNS,
        "markup",
        reconciled,
    )


def _weighted_mirror_average(exported: Column, adjusted_imports: Column) -> Column:
    total_error = F.col("exporter_error") + F.col("importer_error")
    weighted_sum = exported * F.col("importer_error") + adjusted_imports * F.col(
        "exporter_error"
    )
    return F.coalesce(
        F.try_divide(weighted_sum, total_error), (exported + adjusted_imports) / 2
    )
