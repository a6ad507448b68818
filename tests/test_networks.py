"""Compare graph algorithms with brute-force results, below and above the per-task size limit."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests import brute_force
from tests.helpers import row_multiset, make_df, run_sql
from tradeloom.networks.backbone import spanning_backbone
from tradeloom.networks.blocs import MAX_GREEDY_LINKS, trade_blocs
from tradeloom.networks.centrality import supplier_rank
from tradeloom.networks.complexity import fitness_and_complexity
from tradeloom.networks.components import connected_components
from tradeloom.networks.overlaps import compute_overlaps
from tradeloom.networks.pieces import MAX_TASK_LINKS, map_group_batches, split_by_size
from tradeloom.queries import networks
from tradeloom.queries.facts import YRP_SQL, YRPC_SQL
from tradeloom.queries.indicators import PRODUCT_PROXIMITY_SQL, REVEALED_ADVANTAGE_SQL
from tradeloom.schemas import FACTS

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(params=["untidy", "generated"])
def folder(request, untidy_folder, data_root):
    return untidy_folder if request.param == "untidy" else str(data_root / "sf0.001")


def sql_rows(folder, sql):
    return list(run_sql(folder, sql).itertuples(index=False, name=None))


def test_map_group_batches_keeps_groups_intact_across_arrow_batches(spark, setting):
    setting(BATCH_ROWS, "4")
    keys = [key for key in range(30) for _ in range(1 + key % 9)]

    def count_by_key(batch):
        return batch.groupby("key", as_index=False).size()

    df = make_df(spark, [(key,) for key in keys], "key int")
    assert row_multiset(
        map_group_batches(df, ["key"], count_by_key, "key int, size long")
    ) == row_multiset(Counter(keys).items())


def test_split_by_size_separates_only_oversized_groups(spark):
    df = make_df(spark, [(1,), (1,), (2,), (2,), (2,)], "key int")
    assert [row_multiset(part) for part in split_by_size(df, ["key"], 2)] == [
        {(1,): 2},
        {(2,): 3},
    ]
    assert split_by_size(df, ["key"], 3)[1] is None


@pytest.mark.parametrize("max_task_links", [25, MAX_TASK_LINKS])
def test_connected_components_of_chain_star_and_isolated_nodes(spark, max_task_links):
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(200)]
    star = [(f"spoke{i}", "é-hub") for i in range(100)]
    edges = [*chain, *star, *star[:5], ("", ""), ("x", "y"), ("y", "x")]
    _, components = brute_force.spanning_forest(edges)
    result_df = connected_components(
        make_df(spark, edges, "a string, b string"), max_task_links
    )
    assert row_multiset(result_df) == row_multiset(
        (node, min(members), len(members)) for node, members in components.items()
    )


@pytest.mark.parametrize("block_items", [3, 512])
def test_overlaps_are_independent_of_block_size(spark, block_items):
    rng = random.Random(1)
    items = ["", "Z", "a", "é", "￿", "\U0001f6e2", *map(str, range(8))]
    baskets = {
        (year, item): {
            feature: rng.randrange(1, 9) / 8 for feature in rng.sample("pqrstuvw", size)
        }
        for year in (1990, 1991)
        for item, size in zip(items, rng.choices([1, 2, 5], k=len(items)))
    }
    expected = [
        (
            year,
            a,
            b,
            len(common),
            sum(min(left[f], right[f]) for f in common),
            max(len(left), len(right)),
        )
        for ((year, a), left), ((other_year, b), right) in combinations(
            sorted(baskets.items()), 2
        )
        if year == other_year and (common := left.keys() & right.keys())
    ]
    rows = [
        (*key, *entry) for key, basket in baskets.items() for entry in basket.items()
    ]
    entries_df = make_df(
        spark, rows, "year int, thing string, trait string, share double"
    )
    assert row_multiset(
        compute_overlaps(entries_df, "thing", "trait", "share", block_items)
    ) == row_multiset(expected)


def expected_backbone(proximity_rows):
    return row_multiset(
        (*year, *edge)
        for year, edges in brute_force.group_by_key(proximity_rows, 1).items()
        for edge in brute_force.spanning_forest(
            sorted(edges, key=lambda e: (-e[2], e))
        )[0]
    )


def test_backbone(spark, folder):
    edges = sql_rows(
        folder, f"SELECT * EXCLUDE (shared_reporters) FROM ({PRODUCT_PROXIMITY_SQL})"
    )
    assert row_multiset(
        networks.product_space_backbone(spark, folder)
    ) == expected_backbone(edges)


def test_backbone_with_tied_weights_and_batched_reduction(spark, setting):
    setting(BATCH_ROWS, "10")
    rng = random.Random(2)
    rows = [
        (year, a, b, rng.choice([1 / 3, 0.5, 1.0]))
        for year in (1990, 1991)
        for component in "xy"
        for a, b in combinations([f"{component}{i:02}" for i in range(20)], 2)
        if rng.random() < 0.6
    ]
    edges_df = make_df(
        spark, rows, "year int, code_a string, code_b string, proximity double"
    )
    assert row_multiset(
        spanning_backbone(edges_df.repartition(3), 30)
    ) == expected_backbone(rows)


def assert_ranks(result_df, yrpc, iterations):
    edges = [
        (year, code, partner, reporter, exports)
        for year, reporter, partner, code, exports, _ in yrpc
        if exports > 0 and partner != reporter and code not in (None, "9999")
    ]
    expected = {
        (*network_key, node): score
        for network_key, network_edges in brute_force.group_by_key(edges, 2).items()
        for node, score in brute_force.page_rank(network_edges, iterations).items()
    }
    rows = result_df.collect()
    assert len(rows) == len(expected)
    assert {row[:3]: row.score for row in rows} == pytest.approx(expected, rel=1e-9)


def test_supplier_rank(spark, folder):
    assert_ranks(
        networks.trade_network_rank(spark, folder), sql_rows(folder, YRPC_SQL), 20
    )


def test_supplier_rank_of_oversized_networks(spark, untidy_folder):
    yrpc = sql_rows(untidy_folder, YRPC_SQL)
    assert_ranks(
        supplier_rank(make_df(spark, yrpc, FACTS["yrpc"]), 4, max_task_links=4), yrpc, 4
    )


def expected_specialisations(folder):
    return [row[:3] for row in sql_rows(folder, REVEALED_ADVANTAGE_SQL) if row[-1]]


def assert_complexity(result_df, specialisations, iterations):
    expected = {
        (year, kind, code, sum(edge[side] == code for edge in edges)): score
        for (year,), edges in brute_force.group_by_key(specialisations, 1).items()
        for side, (kind, scores) in enumerate(
            brute_force.fitness_and_complexity(edges, iterations).items()
        )
        for code, score in scores.items()
    }
    rows = result_df.collect()
    assert len(rows) == len(expected)
    assert {row[:4]: row.score for row in rows} == pytest.approx(
        expected, rel=1e-9, abs=0
    )


def test_complexity(spark, folder):
    assert_complexity(
        networks.economic_complexity(spark, folder),
        expected_specialisations(folder),
        20,
    )


def test_complexity_of_oversized_years(spark, untidy_folder):
    rows = expected_specialisations(untidy_folder)
    specialisations_df = make_df(
        spark, rows, "year int, reporter_iso string, commodity_code string"
    )
    assert_complexity(
        fitness_and_complexity(specialisations_df, 4, max_task_links=8), rows, 4
    )


def assert_valid_blocs(result_df, yrp):
    exports = [row[:4] for row in yrp if row[3] > 0 and row[1] != row[2]]
    edges_by_year = brute_force.group_by_key(exports, 1)
    results_by_year = brute_force.group_by_key(result_df.collect(), 1)
    assert edges_by_year.keys() == results_by_year.keys()
    for year, rows in results_by_year.items():
        bloc_by_country = {country: bloc for country, bloc, _ in rows}
        nodes = {
            country for *endpoints, _ in edges_by_year[year] for country in endpoints
        }
        assert sorted(row[0] for row in rows) == sorted(nodes)
        assert all(
            bloc_by_country[bloc] == bloc <= country
            for country, bloc in bloc_by_country.items()
        )
        modularity = brute_force.modularity(edges_by_year[year], bloc_by_country)
        assert [row[2] for row in rows] == pytest.approx(
            [modularity] * len(rows), abs=1e-12
        )
        assert (
            modularity
            >= 0.9 * brute_force.greedy_modularity(edges_by_year[year]) - 1e-6
        )


def test_blocs(spark, folder):
    assert_valid_blocs(networks.trade_blocs(spark, folder), sql_rows(folder, YRP_SQL))


@pytest.mark.parametrize("max_task_links", [1, 150, MAX_TASK_LINKS])
def test_detects_synthetic_blocs(spark, max_task_links):
    rng = random.Random(3)
    countries = [f"{region}{i}" for region in "abc" for i in range(8)]
    rows = [
        (1990, a, b, rng.uniform(1, 2) * (20 if a[0] == b[0] else 1), 0.0)
        for a in countries
        for b in countries
    ]
    result_df = trade_blocs(make_df(spark, rows, FACTS["yrp"]), max_task_links)
    assert row_multiset(result_df.select("country_iso", "bloc")) == row_multiset(
        (c, f"{c[0]}0") for c in countries
    )
    assert_valid_blocs(result_df, rows)


def test_weak_blocs_in_oversized_year_have_modularity_close_to_greedy(spark):
    rng = random.Random(6)
    rows = [
        (
            1990,
            f"c{a}",
            f"c{b}",
            rng.lognormvariate(0, 1) * (2 if a % 6 == b % 6 else 1),
            0.0,
        )
        for a, b in combinations(range(460), 2)
    ]
    assert len(rows) > MAX_GREEDY_LINKS
    assert_valid_blocs(trade_blocs(make_df(spark, rows, FACTS["yrp"])), rows)
