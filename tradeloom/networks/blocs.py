"""Detect trade blocs (communities in the trade network) by greedy modularity maximization."""

import heapq
from collections import Counter, defaultdict
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.networks.pieces import split_by_size
from tradeloom.operators.frames import union_all
from tradeloom.schemas import EXPORTS
from tradeloom.sources.scratch import materialize

# Greedy merging is sequential, so the limit is lower than memory would allow. It covers a complete
# graph of about 450 countries, which takes seconds to process.
MAX_GREEDY_LINKS = 100_000

# Refinement stops once the total modularity gain of all candidate moves falls below this threshold.
_MIN_MODULARITY_GAIN = 1e-6


def trade_blocs(yrp: DataFrame, max_task_links: int = MAX_GREEDY_LINKS) -> DataFrame:
    """Return each country's yearly `bloc` (its smallest member's code) and the year's `modularity`.

    Edges are weighted by the two countries' exports to each other. Years with up to
    `max_task_links` edges are merged in memory. Larger graphs are first coarsened using joins that
    apply many merges in parallel. Some of those merges are suboptimal, so the result is refined on
    the original edges by moving countries between blocs until modularity stops improving.
    """
    exports = yrp.where(
        (F.col(EXPORTS) > 0) & (F.col("reporter_iso") != F.col("partner_iso"))
    )
    directed = exports.select(
        "year", "reporter_iso", "partner_iso", F.col(EXPORTS).cast("double")
    )
    small, large = split_by_size(
        _sum_undirected_links(directed), ["year"], max_task_links
    )
    links = small if large is None else small.unionByName(large)
    members = (
        _symmetrize_links(links)
        .select("year", "node", F.col("node").alias("leader"))
        .distinct()
    )

    small_graphs, oversized_links = [small], large
    for seed in count():
        if large is None or (merges := _merge_by_joins(large, seed)) is None:
            break
        members = materialize(_relabel_blocs(members, "leader", merges))
        coarsened = _sum_undirected_links(
            _relabel_blocs(_relabel_blocs(large, "a", merges), "b", merges)
        )
        small, large = split_by_size(coarsened, ["year"], max_task_links)
        small_graphs.append(small)

    by_year = union_all(small_graphs).groupBy("year")
    merges = by_year.applyInPandas(
        _merge_in_memory, "year int, node string, into string"
    )
    members = materialize(_relabel_blocs(members, "leader", merges))
    return _label_and_score_blocs(
        members if oversized_links is None else _refine_blocs(members, oversized_links),
        links,
    )


def _sum_undirected_links(links: DataFrame) -> DataFrame:
    """Sum the weights of `(year, a, b, weight)` rows per year and edge, ignoring direction."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    renamed = links.toDF("year", "a", "b", "weight")
    return renamed.groupBy("year", *endpoints).agg(F.sum("weight").alias("weight"))


def _symmetrize_links(links: DataFrame) -> DataFrame:
    """Emit each edge in both directions, with endpoints `node` and `other`."""
    directions = [
        F.struct(F.col(a).alias("node"), F.col(b).alias("other"))
        for a, b in ("ab", "ba")
    ]
    return links.select("year", F.inline(F.array(*directions)), "weight")


def _relabel_blocs(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each bloc label in `column` with its merge target, if it has one."""
    joined = df.join(merges.withColumnRenamed("node", column), ["year", column], "left")
    return joined.withColumn(column, F.coalesce("into", column)).select(*df.columns)


def _merge_in_memory(links: pd.DataFrame) -> pd.DataFrame:
    """Merge blocs by largest modularity gain until no gain remains (Clauset-Newman-Moore)."""
    strength = Counter()
    adjacency = defaultdict(Counter)
    for a, b, weight in zip(
        links["a"], links["b"], links["weight"] / (2 * links["weight"].sum())
    ):
        strength[a] += weight
        strength[b] += weight
        if a != b:
            adjacency[a][b] = adjacency[b][a] = weight

    def make_heap_entry(a: str, b: str) -> tuple[float, str, str]:
        return strength[a] * strength[b] - adjacency[a][b], min(a, b), max(a, b)

    # Growing a bloc only lowers the gain of its stale entries, so revalidate them lazily on pop.
    heap = sorted(
        make_heap_entry(a, b) for a in adjacency for b in adjacency[a] if a < b
    )
    members = {node: [node] for node in strength}
    while heap and heap[0][0] < 0:
        _, a, b = best = heapq.heappop(heap)
        if a not in members or b not in members:
            continue
        if make_heap_entry(a, b) != best:
            heapq.heappush(heap, make_heap_entry(a, b))
            continue
        if len(adjacency[a]) < len(adjacency[b]):
            a, b = b, a
        members[a] += members.pop(b)
        strength[a] += strength[b]
        for neighbour, weight in adjacency.pop(b).items():
            del adjacency[neighbour][b]
            if neighbour != a:
                adjacency[a][neighbour] = adjacency[neighbour][a] = (
                    adjacency[a][neighbour] + weight
                )
                heapq.heappush(heap, make_heap_entry(a, neighbour))

    assignments = [(node, bloc) for bloc, nodes in members.items() for node in nodes]
    return pd.DataFrame(assignments, columns=["node", "into"]).assign(
        year=links["year"].iloc[0]
    )


def _merge_by_joins(links: DataFrame, seed: int) -> DataFrame | None:
    """Map blocs to their highest-gain neighbour, or return None if no merge improves modularity.

    Only blocs at or below the median strength move, which defers the highest-impact merges. When
    both blocs qualify, a seeded hash decides which may move, so they don't just swap labels.
    """
    symmetric_links = _symmetrize_links(links)
    strengths = materialize(
        symmetric_links.groupBy("year", "node").agg(F.sum("weight").alias("strength"))
    )
    totals = strengths.groupBy("year").agg(F.sum("strength").alias("total"))
    gain = F.col("weight") - F.col("strength") * F.col("other_strength") / F.col(
        "total"
    )
    candidates = materialize(
        symmetric_links.where(F.col("node") != F.col("other"))
        .join(strengths, ["year", "node"])
        .join(strengths.toDF("year", "other", "other_strength"), ["year", "other"])
        .join(totals, "year")
        .where(gain > 0)
        .groupBy("year", "node")
        .agg(F.max(F.struct(gain, "other", "other_strength", "strength")).alias("best"))
        .select("year", "node", "best.other", "best.other_strength", "best.strength")
    )
    if candidates.isEmpty():
        return None
    medians = candidates.groupBy("year").agg(
        F.percentile_approx("strength", 0.5).alias("median")
    )
    hash_bits = {name: F.xxhash64(F.lit(seed), name) < 0 for name in ("node", "other")}
    is_target_fixed = (F.col("other_strength") > F.col("median")) | (
        hash_bits["other"] & ~hash_bits["node"]
    )
    can_merge = (F.col("strength") <= F.col("median")) & is_target_fixed
    merges = candidates.join(medians, "year").where(can_merge)
    return materialize(merges.select("year", "node", F.col("other").alias("into")))


def _refine_blocs(members: DataFrame, links: DataFrame) -> DataFrame:
    """Reassign countries to their highest-gain blocs in batches until modularity converges."""
    symmetric_links = materialize(_symmetrize_links(links))
    strengths = symmetric_links.groupBy("year", "node").agg(
        F.sum("weight").alias("strength")
    )
    totals = symmetric_links.groupBy("year").agg(F.sum("weight").alias("total"))
    strengths = materialize(strengths.join(totals, "year"))
    while True:
        candidates = materialize(_find_best_moves(members, symmetric_links, strengths))
        exceeds_min_gain = (
            F.sum(2 * F.col("gain") / F.col("total")) > _MIN_MODULARITY_GAIN
        )
        if (
            candidates.groupBy("year")
            .agg(exceeds_min_gain.alias("go_on"))
            .where("go_on")
            .isEmpty()
        ):
            return members
        with_moves = members.join(
            _select_compatible_moves(candidates, links), ["year", "node"], "left"
        )
        members = materialize(
            with_moves.withColumn("leader", F.coalesce("to", "leader")).drop("to")
        )


def _find_best_moves(
    members: DataFrame, symmetric_links: DataFrame, strengths: DataFrame
) -> DataFrame:
    """Find each country's best move (`leader` -> `to`) with a positive `gain` when applied alone."""
    member_strengths = members.join(strengths, ["year", "node"])
    blocs = member_strengths.groupBy("year", F.col("leader").alias("to")).agg(
        F.sum("strength").alias("mass")
    )
    neighbours = symmetric_links.join(
        members.toDF("year", "other", "to"), ["year", "other"]
    )
    noop_moves = member_strengths.select("year", "node", "leader", F.lit(0.0))
    is_current_bloc = F.col("to") == F.col("leader")
    strength_without_node = F.col("mass") - F.when(
        is_current_bloc, F.col("strength")
    ).otherwise(0)
    insertion_gain = F.col("weight") - F.col(
        "strength"
    ) * strength_without_node / F.col("total")
    return (
        neighbours.select("year", "node", "to", "weight")
        .union(noop_moves)
        .groupBy("year", "node", "to")
        .agg(F.sum("weight").alias("weight"))
        .join(blocs, ["year", "to"])
        .join(member_strengths, ["year", "node"])
        .groupBy("year", "node", "leader", "strength", "total")
        .agg(
            F.max_by("to", F.struct(insertion_gain, "to")).alias("to"),
            (
                F.max(insertion_gain) - F.max(F.when(is_current_bloc, insertion_gain))
            ).alias("gain"),
        )
        .where(F.col("gain") > 0)
    )


def _select_compatible_moves(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Rank each year's moves by gain and select the prefix with the highest cumulative gain.

    A move's gain depends on earlier moves, through its edges to the countries that moved and the
    change in strength of its source and target blocs. Both are accounted for exactly, so every
    iteration increases modularity by at least the best single gain.
    """
    rank = F.row_number().over(
        Window.partitionBy("year").orderBy(F.desc("gain"), "node")
    )
    candidates = materialize(candidates.withColumn("turn", rank))

    move_pairs = links
    for endpoint in "ab":
        move = F.struct("turn", "leader", "to").alias(f"move_{endpoint}")
        move_pairs = move_pairs.join(
            candidates.select("year", F.col("node").alias(endpoint), move),
            ["year", endpoint],
        )
    move_a, move_b = F.col("move_a"), F.col("move_b")
    signs = {"to": 1, "leader": -1}
    interaction = sum(
        (move_a[field_a] == move_b[field_b]).cast("int")
        * signs[field_a]
        * signs[field_b]
        for field_a in signs
        for field_b in signs
    )
    edge_corrections = move_pairs.select(
        "year", F.greatest(move_a.turn, move_b.turn), interaction * F.col("weight")
    )

    signed_blocs = [
        F.struct(F.col(field).alias("bloc"), F.lit(signs[field]).alias("sign"))
        for field in signs
    ]
    delta = F.col("sign") * F.col("strength")
    prior_delta = (
        F.sum(delta).over(Window.partitionBy("year", "bloc").orderBy("turn")) - delta
    )
    strength_corrections = candidates.select(
        "*", F.inline(F.array(*signed_blocs))
    ).select("year", "turn", -delta * prior_delta / F.col("total"))

    cumulative_gain = (
        F.sum("gain").over(Window.partitionBy("year").orderBy("turn")).alias("so_far")
    )
    gains = (
        candidates.select("year", "turn", "gain")
        .union(edge_corrections)
        .union(strength_corrections)
    )
    cutoffs = (
        gains.select("year", "turn", cumulative_gain)
        .groupBy("year")
        .agg(F.max_by("turn", "so_far"))
    )
    selected = candidates.join(cutoffs.toDF("year", "last"), "year").where(
        F.col("turn") <= F.col("last")
    )
    return selected.select("year", "node", "to")


def _label_and_score_blocs(members: DataFrame, links: DataFrame) -> DataFrame:
    """Label each bloc by its smallest member and compute yearly modularity on the original edges."""
    internal_weight = F.when(
        F.col("leader") == F.col("other_leader"), F.col("weight")
    ).otherwise(0)
    blocs = (
        _symmetrize_links(links)
        .join(members, ["year", "node"])
        .join(members.toDF("year", "other", "other_leader"), ["year", "other"])
        .groupBy("year", "leader")
        .agg(F.sum(internal_weight).alias("inside"), F.sum("weight").alias("strength"))
    )
    total = F.sum("strength")
    modularity = F.sum("inside") / total - F.sum(F.col("strength") ** 2) / total**2
    yearly_modularity = blocs.groupBy("year").agg(modularity.alias("modularity"))
    labels = members.groupBy("year", "leader").agg(F.min("node").alias("bloc"))
    result = members.join(labels, ["year", "leader"]).join(yearly_modularity, "year")
    return result.select(
        "year", F.col("node").alias("country_iso"), "bloc", "modularity"
    )
