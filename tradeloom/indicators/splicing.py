"""Splice trade series to remove level shifts caused by classification changes.

A converted code covers more or fewer goods than the HS92 heading it maps to, so the published
series jumps when the source changes. Years in which a country reported in two classifications
isolate the size of that shift from any real growth.
"""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.classifications import SOURCES
from tradeloom.operators.consolidation import SOURCE_COLUMNS
from tradeloom.operators.frames import join_null_safe
from tradeloom.schemas import CODE, FLOW_CELL_KEYS, FLOW_LINK_KEYS, VALUE

# All (newer, older) source pairs.
_SOURCE_PAIRS = list(combinations(SOURCES, 2))
# Scopes for estimating a shift, in order of preference: the series itself, then all of the
# reporter's series for the same heading.
_OVERLAP_SCOPES = ("series", "reporter")


def splice_series(source_sums_df: DataFrame, min_overlap: int = 3) -> DataFrame:
    """Rescale each series from `source_sums` to the level of its `basis`, its newest source.

    If the basis reported a positive value, it is used as `spliced_usd`. Otherwise each older source
    is scaled by its median ratio to the basis over at least `min_overlap` overlapping cells, and
    the largest scaled value is used. `source` and `factor` record each value's lineage. `evidence`
    is the scope the factor was estimated on: `series` or `reporter`. It is `basis` if no factor is
    needed and `none` if there is not enough overlap to estimate one.
    """
    series_window = Window.partitionBy(*FLOW_LINK_KEYS)
    reporter_ratios_df = source_sums_df.groupBy("reporter_iso", CODE).agg(
        *_median_log_ratios("reporter", min_overlap, lambda agg: agg)
    )
    available_sources = [
        F.when(F.max(column).over(series_window) > 0, source)
        for source, column in SOURCE_COLUMNS.items()
    ]
    ratios_df = source_sums_df.select(
        "*",
        F.coalesce(*available_sources).alias("basis"),
        *_median_log_ratios("series", min_overlap, lambda agg: agg.over(series_window)),
    )
    ratios_df = join_null_safe(
        ratios_df, reporter_ratios_df, ["reporter_iso", CODE], "left"
    )
    best = F.greatest(*map(_rescaled_candidate, SOURCES)).alias("best")
    best_fields = [
        f"best.{name}" for name in ("source", "factor", "evidence", "spliced_usd")
    ]
    return ratios_df.select("*", best).select(
        *FLOW_CELL_KEYS, VALUE, "basis", *best_fields
    )


def _median_log_ratios(
    scope: str, min_overlap: int, apply_scope: Callable[[Column], Column]
) -> list[Column]:
    """Return the median log ratio for each source pair, or null if the overlap is too small."""
    shifts = []
    for newer, older in _SOURCE_PAIRS:
        log_ratio = F.ln(SOURCE_COLUMNS[newer]) - F.ln(SOURCE_COLUMNS[older])
        shift = F.when(
            apply_scope(F.count(log_ratio)) >= min_overlap,
            apply_scope(F.percentile_approx(log_ratio, 0.5)),
        )
        shifts.append(shift.alias(f"{scope}_{newer}_{older}"))
    return shifts


def _log_ratio_to_basis(source: str, scope: str) -> Column:
    """Return the log shift from a source to the basis, chaining via the middle source if needed."""
    newest, middle, oldest = SOURCES
    shifts = {pair: F.col("_".join([scope, *pair])) for pair in _SOURCE_PAIRS}
    chained = shifts[newest, middle] + shifts[middle, oldest]
    shifts[newest, oldest] = F.coalesce(shifts[newest, oldest], chained)
    candidates = [
        F.when(F.col("basis") == newer, shift)
        for (newer, older), shift in shifts.items()
        if older == source
    ]
    return F.coalesce(*candidates, F.lit(None).cast("double"))


def _rescaled_candidate(source: str) -> Column:
    """Build a source's candidate struct, ranked by basis, then larger value, then newer source."""
    shifts = {scope: _log_ratio_to_basis(source, scope) for scope in _OVERLAP_SCOPES}
    factor = F.exp(F.coalesce(*shifts.values(), F.lit(0)))
    evidence = F.coalesce(
        F.when(F.col("basis") == source, "basis"),
        *[F.when(shift.isNotNull(), scope) for scope, shift in shifts.items()],
        F.lit("none"),
    )
    reported = F.col(SOURCE_COLUMNS[source])
    candidate = F.struct(
        (F.col("basis").eqNullSafe(source) & (reported > 0)).alias("is_basis"),
        (reported * factor).alias("spliced_usd"),
        F.lit(-SOURCES.index(source)).alias("newness"),
        F.lit(source).alias("source"),
        factor.alias("factor"),
        evidence.alias("evidence"),
    )
    return F.when(reported.isNotNull(), candidate)
