"""Access to the published tables for downstream queries.

If the input folder is a release root, the stored tables are read, including all refreshed and
appended years. Otherwise they are derived from the raw tables.
"""

from pyspark.sql import DataFrame

from tradeloom.operators import consolidation, dimensions
from tradeloom.operators.netting import net_trade
from tradeloom.operators.totals import fact_totals, lookup_totals
from tradeloom.plans.summary import build_dimension
from tradeloom.sources.inputs import Inputs
from tradeloom.sources.outputs import Outputs
from tradeloom.sources.scratch import materialize


def heading_rows(inputs: Inputs) -> DataFrame:
    """Return the detail rows from all sources, mapped to HS92 headings."""
    return consolidation.heading_rows(inputs.records(), inputs.correlation())


def consolidated(inputs: Inputs) -> DataFrame:
    """Read the consolidated four-digit series if published, otherwise build it."""
    if (table := _release_outputs(inputs).consolidated_trade()).is_published():
        return table.read()
    return consolidation.consolidate_records(inputs.records(), inputs.correlation())


def fact(inputs: Inputs, name: str) -> DataFrame:
    """Read the given fact table if published, otherwise build it."""
    if (table := _release_outputs(inputs).fact(name)).is_published():
        return table.read()
    if name == "yrpc":
        return net_trade(heading_rows(inputs), consolidation.largest_source_sum)
    if name == "yr_groups":
        lookup = dimensions.commodities(inputs.product_codes())
    elif name == "yr_communities":
        headings = dimensions.headings(inputs.product_codes())
        lookup = dimensions.community_members(headings, inputs.product_names())
    else:
        return fact_totals(fact(inputs, "yrpc"), name)
    # Materialize the lookup so Spark knows its size and broadcasts it before shuffling the facts.
    return lookup_totals(fact(inputs, "yrpc"), materialize(lookup), name)


def stored_fact(inputs: Inputs, name: str) -> DataFrame:
    """Return a fact table, materializing it for reuse unless it is already published."""
    df = fact(inputs, name)
    return df if _release_outputs(inputs).fact(name).is_published() else materialize(df)


def facts(inputs: Inputs, *names: str) -> list[DataFrame]:
    """Return `yrpc` rollups that need no lookup join, harmonising the raw tables at most once."""
    if all(_release_outputs(inputs).fact(name).is_published() for name in names):
        return [fact(inputs, name) for name in names]
    yrpc = stored_fact(inputs, "yrpc")
    return [fact_totals(yrpc, name) for name in names]


def dimension(inputs: Inputs, name: str) -> DataFrame:
    """Read the given dimension table if published, otherwise build it."""
    if (table := _release_outputs(inputs).dimension(name)).is_published():
        return table.read()
    return build_dimension(inputs, name)


def _release_outputs(inputs: Inputs) -> Outputs:
    return Outputs(inputs.spark, inputs.folder.path)
