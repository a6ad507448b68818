"""Net out goods in transit by subtracting re-exports from exports and re-imports from imports.

A conditional aggregation combines a cell's flows in one shuffle, where joins would need four, and
handles null codes without special casing. Given `heading_rows` as input and `largest_source_sum`
as its `flow_value`, an operator also consolidates the sources in the same shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.classifications import FLOWS, REFLOWS
from tradeloom.functions.values import net_value, total, turnover
from tradeloom.schemas import CELL_KEYS, EXPORTS, IMPORTS, VALUE

DIRECTIONS = {"export": EXPORTS, "import": IMPORTS}

# Builds an aggregate expression for the value of a cell's rows that match a predicate.
FlowValue = Callable[[Column], Column]


def _plain_sum(where: Column) -> Column:
    return total(VALUE, where)


def net_trade(trade: DataFrame, flow_value: FlowValue = _plain_sum) -> DataFrame:
    """Compute net exports and net imports per cell from trade rows at a single aggregate level.

    Both use the reporter's own figures. A direction with no gross flow is 0 regardless of its
    re-flow, and cells with no net trade in either direction are dropped.
    """
    flow_exprs = [flow_value(F.col("trade_flow") == flow).alias(flow) for flow in FLOWS]
    net_exprs = [
        F.coalesce(net_value(gross, REFLOWS[gross]), F.lit(0)).alias(measure)
        for gross, measure in DIRECTIONS.items()
    ]
    return (
        trade.groupBy(*CELL_KEYS)
        .agg(*flow_exprs)
        .select(*CELL_KEYS, *net_exprs)
        .where(turnover() > 0)
    )


def net_flows(trade: DataFrame, flow_value: FlowValue = _plain_sum) -> DataFrame:
    """Return each gross flow with its re-flow, net value and netting `outcome`.

    The outcome is `orphan` (a re-flow without a gross flow), `floored` (the difference is
    negative), `netted` or `plain` (there is no re-flow).
    """
    flow = F.col("trade_flow")
    is_gross = flow.isin(*REFLOWS)
    direction = F.coalesce(
        *[F.when(flow.isin(*pair), pair[0]) for pair in REFLOWS.items()]
    )
    flows_df = (
        trade.where(flow.isin(*FLOWS))
        .groupBy(direction.alias("direction"), *CELL_KEYS)
        .agg(
            flow_value(is_gross).alias("gross_usd"),
            flow_value(~is_gross).alias("reflow_usd"),
        )
    )
    gross = F.col("gross_usd")
    reflow = F.col("reflow_usd")
    outcome = (
        F.when(gross.isNull(), "orphan")
        .when(gross < F.coalesce(reflow, F.lit(0)), "floored")
        .when(reflow.isNotNull(), "netted")
        .otherwise("plain")
    )
    return flows_df.withColumns(
        {"net_usd": net_value(gross, reflow), "outcome": outcome}
    )


def net_by_direction(
    trade: DataFrame, direction: str, flow_value: FlowValue = _plain_sum
) -> DataFrame:
    """Return net exports or net imports for every cell with that gross flow, including zeros."""
    direction_df = trade.where(F.col("trade_flow").isin(direction, REFLOWS[direction]))
    net_df = net_flows(direction_df, flow_value).where(F.col("gross_usd").isNotNull())
    return net_df.select(*CELL_KEYS, F.col("net_usd").alias(VALUE))
