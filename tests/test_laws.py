"""Property-based tests for invariants that must hold for any input."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import row_multiset, make_df
from tests.samples import NAN
from tradeloom import schemas
from tradeloom.classifications import FLOWS
from tradeloom.operators.consolidation import consolidate, consolidate_records
from tradeloom.operators.conversion import convert, resolve_hops, roll_up
from tradeloom.operators.netting import net_trade
from tradeloom.queries import derived

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)

codes = st.sampled_from(["00111", "00112", "68212", "", None])
trade_rows = st.lists(
    st.tuples(
        st.just(5),
        st.sampled_from(FLOWS),
        st.sampled_from([1990, 1991]),
        st.just("aaa"),
        st.sampled_from(["bbb", "BBB"]),
        codes,
        st.sampled_from([None, NAN]) | st.integers(-50, 200).map(float),
    ),
    min_size=10,
    max_size=40,
)
correlation_rows = st.lists(
    st.tuples(codes, codes, st.sampled_from(["010111", "010119", "740311", None])),
    max_size=10,
)


def value_per_relation(rows):
    totals = Counter()
    for _, flow, year, reporter, partner, _, value in rows:
        totals[flow, year, reporter, partner] += (
            value if value and value == value else 0
        )
    return dict(totals)


@few_examples
@given(trade_rows, correlation_rows, st.sampled_from(["sitc1", "sitc2"]), st.booleans())
def test_conversion_and_rollup_preserve_totals(
    spark, rows, mappings, source, match_nulls
):
    correlation_df = make_df(spark, mappings, schemas.CORRELATION)
    converted_df = convert(
        make_df(spark, rows, schemas.TRADE), correlation_df, source, match_nulls
    )
    assert value_per_relation(roll_up(converted_df).collect()) == value_per_relation(
        rows
    )


@few_examples
@given(correlation_rows)
def test_concordances_ignore_row_order_and_duplicates(spark, mappings):
    original_df, duplicated_df = (
        make_df(spark, rows, schemas.CORRELATION)
        for rows in (mappings, 2 * mappings[::-1])
    )
    assert row_multiset(resolve_hops(original_df)) == row_multiset(
        resolve_hops(duplicated_df)
    )


@few_examples
@given(trade_rows, trade_rows)
def test_consolidation_is_commutative_and_idempotent(spark, left_rows, right_rows):
    left_df, right_df = (
        make_df(spark, rows, schemas.TRADE) for rows in (left_rows, right_rows)
    )
    assert row_multiset(consolidate(left_df, right_df)) == row_multiset(
        consolidate(right_df, consolidate(left_df), right_df)
    )


@few_examples
@given(trade_rows)
def test_net_trade_has_one_nonzero_row_per_key(spark, rows):
    net_rows = net_trade(make_df(spark, rows, schemas.TRADE)).collect()
    assert len({row[:4] for row in net_rows}) == len(net_rows)
    assert all(min(row[4:]) >= 0 and sum(row[4:]) > 0 for row in net_rows)


def test_years_are_consolidated_independently(untidy):
    partial_results = [
        row_multiset(
            consolidate_records(
                untidy.records(), untidy.correlation(), range(start_year, 2021, 2)
            )
        )
        for start_year in (1962, 1963)
    ]
    assert partial_results[0] + partial_results[1] == row_multiset(
        derived.consolidated(untidy)
    )


def test_netting_in_one_shuffle_equals_netting_the_consolidated_table(untidy):
    assert row_multiset(derived.fact(untidy, "yrpc")) == row_multiset(
        net_trade(derived.consolidated(untidy))
    )
