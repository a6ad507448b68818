"""Distributed training and scoring for an interpolated modified Kneser-Ney n-gram model.

A text is tokenized into words, with ASCII letters lowercased, followed by an end token. Words and
n-grams are identified by their 64-bit hashes.

Scores are additive. Each token starts with the log probability of an unknown word. Each context
seen in training adds its log interpolation weight, and each n-gram seen in training adds the
contribution of its own count. A text's log probability is thus a sum of one `weight` per n-gram.

Most n-grams occur only once, so a (key, weight) row for each would be several times the size of the
corpus. Instead, the model is stored as compressed counts, from which each shard derives its weights.
Shards are processed in groups called *waves*, and each wave's shuffle data is released before the
next starts. A wave writes one bundle of subtotals per *page* (block of texts) for a final aggregation.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import arrays, bundles
from tradeloom.llm.lookups import HotEntries, KeyBloomFilter
from tradeloom.llm.ngram_shards import (
    BEGIN,
    END,
    PAIRS,
    TALLIES,
    UNKNOWN,
    WINDOWS,
    Entries,
    Shard,
    Sharding,
    Smoothing,
    Weighting,
    sum_ngram_counts,
)
from tradeloom.llm.rows import join_aggregate, text_digest
from tradeloom.llm.words import Words, iter_blocks, count_items, small_batches
from tradeloom.operators.frames import union_all
from tradeloom.sources.scratch import ScratchTable, materialize

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Target training tokens per shard, and the minimum when adding shards to fill all shuffle partitions.
_SHARD_TOKENS = 1 << 19
_LEAST_SHARD_TOKENS = 1 << 14
# To limit skew, a shard with more window lookups than this is spread over salted replicas (*lanes*).
_LANE_WINDOWS = 1 << 22
# Target number of waves, and the minimum windows per wave needed to justify another scan.
_WAVES, _LEAST_WAVE_WINDOWS = 6, 12 << 20
# Bytes of text split into windows at a time. Windows overlap, so each word appears in several.
_BLOCK_BYTES = 1 << 19
_ENTRIES_SCHEMA = "key long, length int, weight double, count long"
# Tags for the bundles routed back to a chunk of texts.
_TEXTS, _SUMS = 0, 1
_TOTALS_SCHEMA = "digest binary, wave long, windows long, weight double, n_seen long"
_ALL_WAVES = -1


@dataclass(frozen=True)
class NgramModel:
    """A trained model: materialized `counts` bundles, balanced `waves` of shards, and `weighting`."""

    counts: DataFrame
    waves: list[slice]
    weighting: Weighting

    @property
    def order(self) -> int:
        return self.weighting.sharding.order

    @property
    def unknown_weight(self) -> float:
        return log10(self.weighting.smoothing.unknown)

    @property
    def table(self) -> DataFrame:
        """One row per n-gram, with its `key`, `length`, `weight` and training `count`."""
        words = self.weighting.words
        codes = np.flatnonzero(words.counts)
        frequent = Entries(
            slice(-2, -1), codes[None], words.weights[codes], words.counts[codes]
        )
        frequent_table = _entries_to_arrow(self.weighting.sharding, frequent)
        entries = _sharded_entries(self.counts, self.weighting).union(
            self.counts.sparkSession.createDataFrame(frequent_table, _ENTRIES_SCHEMA)
        )
        by_ngram = entries.groupBy("key", "length")
        return by_ngram.agg(
            F.sum("weight").alias("weight"), F.max("count").alias("count")
        )


def train(docs: DataFrame, order: int = 3, max_hot_words: int = 250_000) -> NgramModel:
    """Train a model on `docs`. If the input is empty, the model gives every text probability 1.

    Highest-order n-grams use raw counts, and lower orders use continuation counts (the number of
    distinct preceding words). Unigrams are interpolated with a uniform distribution over the
    vocabulary plus one unknown word. The `max_hot_words` most frequent words are broadcast; this
    setting does not affect the resulting model.
    """
    spark = docs.sparkSession
    texts = ScratchTable(docs.select("text"))
    with small_batches(spark):
        vocab = count_items(
            texts.rows, lambda block: pa.array(Words(block, True).hashes), "long"
        )
        n_tokens = (vocab.agg(F.sum("count")).first()[0] or 0) + texts.rows.count()
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        min_shards = max(min(n_tokens // _LEAST_SHARD_TOKENS, n_partitions), _WAVES)
        n_shards = max(n_tokens // _SHARD_TOKENS, min_shards)
        sharding = Sharding(
            order, n_shards, HotEntries(vocab, max_hot_words), KeyBloomFilter(vocab)
        )
        waves = _plan_waves(np.full(n_shards, n_tokens // n_shards))
        counts = union_all(
            [materialize(_count_windows(texts.rows, sharding, wave)) for wave in waves]
        )
    texts.discard()
    return NgramModel(
        counts.where(F.col("tag") != TALLIES),
        waves,
        _estimate_weighting(counts, sharding),
    )


def score(
    docs: DataFrame,
    model: NgramModel,
    carry: Sequence[Column | str] = ("doc_id",),
    max_hot_ngrams: int = 250_000,
) -> DataFrame:
    """Return one row per document with the `carry` columns and the document's scores.

    The scores are `n_tokens`, `log10_probability`, `perplexity` and `n_seen`, the number of tokens
    whose longest n-gram occurs in the training data.

    Each document's n-grams are shuffled to the model's shards. Up to `max_hot_ngrams` n-grams that
    repeat in the training data are broadcast instead; this setting does not affect the result. A
    null or empty text is scored as a single end token, and duplicate rows are each scored.
    """
    hot = _hot_windows(model, max_hot_ngrams)
    digest = text_digest().alias("digest")
    with small_batches(docs.sparkSession):
        loads = _count_shard_lookups(docs, model.weighting.sharding, hot)
        texts = docs.select(digest, "text")
        lanes = loads // _LANE_WINDOWS + 1
        subtotals = [
            materialize(_weigh(texts, model, hot, lanes, wave))
            for wave in _plan_waves(loads)
        ]
    keyed_docs = docs.select(F.struct(*carry).alias("carried"), digest)
    scored = join_aggregate(keyed_docs, _aggregate_totals(subtotals), "digest")

    n_tokens = F.col("windows") - 1
    log_prob = n_tokens * model.unknown_weight + F.col("weight")
    return scored.select(
        "carried.*",
        n_tokens.alias("n_tokens"),
        log_prob.alias("log10_probability"),
        F.pow(F.lit(10.0), -log_prob / n_tokens).alias("perplexity"),
        "n_seen",
    )


def unknown_perplexity(model: NgramModel, n_tokens: Column) -> Column:
    """Return the perplexity of a non-empty, entirely out-of-vocabulary text of `n_tokens` tokens."""
    sharding = model.weighting.sharding
    begin = np.array([BEGIN])
    keys = [
        arrays.hash_tuples([begin] * length).item() for length in range(2, model.order)
    ]
    shard = model.counts.where(
        F.col("address") == sharding.address(begin, begin).item()
    )
    start_entries = _sharded_entries(shard, model.weighting).where(
        F.col("key").isin(keys)
    )
    start_weight = start_entries.agg(F.sum("weight")).first()[0] or 0.0
    boundary_weight = model.weighting.words.weights[[BEGIN, END]].sum().item()
    return F.pow(
        F.lit(10.0), -model.unknown_weight - (start_weight + boundary_weight) / n_tokens
    )


def _plan_waves(loads: np.ndarray) -> list[slice]:
    """Split the shards into ranges with roughly equal window counts."""
    return list(
        arrays.batch_slices(loads, max(loads.sum() // _WAVES + 1, _LEAST_WAVE_WINDOWS))
    )


def _filter_to_wave(counts: DataFrame, wave: slice) -> DataFrame:
    return counts.where(F.col("address").between(int(wave.start), int(wave.stop) - 1))


def _count_windows(texts: DataFrame, sharding: Sharding, wave: slice) -> DataFrame:
    """Count windows, sharded by their last two words so suffix continuation counts are shard-local."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            [sharding.windows(block, wave, by_ending=True)[0]]
            for batch in batches
            for block in iter_blocks(batch["text"], _BLOCK_BYTES)
        )
        for (windows,) in bundles.coalesce_chunks(chunks):
            partial_counts = sum_ngram_counts(
                windows.compress(windows[-2] != END, axis=1)
            )
            yield sharding.pack(*partial_counts[-3:-1], WINDOWS, partial_counts)

    def merge_counts(shard_bundles: pa.Table) -> pa.Table:
        totals = np.empty((sharding.width + 1, 0), np.int64)
        chunks = (
            [columns] for _, columns in bundles.iter_bundles(shard_bundles, len(totals))
        )
        for (partial_counts,) in bundles.coalesce_chunks(chunks):
            combined = np.hstack([totals, partial_counts])
            totals = sum_ngram_counts(combined[:-1], combined[-1])
        return sharding.deal(totals)

    partials = texts.mapInArrow(pre_aggregate, bundles.SCHEMA)
    return partials.groupBy("address").applyInArrow(merge_counts, bundles.SCHEMA)


def _estimate_weighting(counts: DataFrame, sharding: Sharding) -> Weighting:
    """Estimate smoothing parameters and frequent-word weights from counts summed across shards."""
    raw_counts, adjusted_counts, context_totals, *successors = _frequent_word_sums(
        counts, sharding
    )
    count_stats = _counts_of_counts(counts, sharding.order)
    count_stats[1] += [
        *((adjusted_counts == count).sum() for count in (1, 2, 3, 4)),
        0,
        0,
    ]
    count_stats[1][-2:] += np.count_nonzero(adjusted_counts), adjusted_counts.sum()
    discounts = {
        length: _estimate_discounts(stats[:4].tolist())
        for length, stats in count_stats.items()
    }

    n1, n2, _, _, vocab_size, total = count_stats[1].tolist()
    reserved_mass = discounts[1][1:] @ [n1, n2, vocab_size - n1 - n2]
    smoothing = Smoothing(
        discounts,
        total,
        float(reserved_mass / total / (vocab_size + 1)) if vocab_size else 1.0,
    )
    weights = np.log10(smoothing.word_probability(adjusted_counts) / smoothing.unknown)
    backoff_mass = discounts.get(2, np.zeros(4))[1:] @ successors
    is_context = context_totals > 0
    weights[is_context] += np.log10(
        backoff_mass[is_context] / context_totals[is_context]
    )
    word_stats = (
        weights,
        np.maximum(raw_counts, context_totals),
        adjusted_counts,
        context_totals,
        backoff_mass,
    )
    return Weighting(
        sharding, smoothing, counts.sparkSession.sparkContext.broadcast(word_stats)
    )


def _frequent_word_sums(counts: DataFrame, sharding: Sharding) -> np.ndarray:
    """Aggregate statistics for the frequent words, with one column per word code.

    The rows are the word's raw count, its adjusted count (`evidence`), the total adjusted count of
    the bigrams starting with it, and the number of those bigrams with adjusted count 1, 2 and 3+.
    """
    names = ["count", "evidence", "following", "once", "twice", "more"]

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare_code = sharding.small_codes
        sums = np.zeros((len(names), rare_code + 1), np.int64)
        for batch in batches:
            for _, bigrams in bundles.iter_bundles(batch, 5):
                first, second = np.where(
                    sharding.is_rare(bigrams[:2]), rare_code, bigrams[:2]
                )
                count, adjusted_count = bigrams[2:4]
                np.add.at(sums[0], second, count)
                np.add.at(sums[1], second, count if sharding.order == 1 else 1)
                if sharding.order > 1:
                    np.add.at(sums[2], first, adjusted_count)
                    np.add.at(sums, (2 + np.minimum(adjusted_count, 3), first), 1)
        codes = np.flatnonzero(sums[:, :rare_code].any(axis=0))
        yield pa.record_batch([codes, *sums.take(codes, axis=1)], ["code", *names])

    schema = ", ".join(f"{name} long" for name in ["code", *names])
    partials = counts.where(F.col("tag") == PAIRS).mapInArrow(pre_aggregate, schema)
    totals = materialize(
        partials.groupBy("code").agg(*[F.sum(name).alias(name) for name in names])
    )
    codes, *columns = (column.to_numpy() for column in totals.toArrow().columns)
    sums = np.zeros((len(names), sharding.small_codes), np.int64)
    sums[:, codes] = columns
    return sums


def _counts_of_counts(counts: DataFrame, order: int) -> dict[int, np.ndarray]:
    """Return count-of-counts statistics for the sharded n-grams, keyed by n-gram length.

    Each value holds the number of n-grams with adjusted count 1, 2, 3 and 4, the total number of
    n-grams, and the sum of their adjusted counts.
    """

    def unpack_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, columns in bundles.iter_bundles(batch, 3):
                yield pa.record_batch(list(columns), ["length", "evidence", "grams"])

    histograms = counts.where(F.col("tag") == TALLIES)
    n_ngrams = F.col("grams")
    adjusted_count = F.col("evidence")
    buckets = [
        F.sum(F.when(adjusted_count == count, n_ngrams).otherwise(0))
        for count in (1, 2, 3, 4)
    ]
    by_length = histograms.mapInArrow(
        unpack_histograms, "length long, evidence long, grams long"
    ).groupBy("length")
    sums = by_length.agg(
        F.array(*buckets, F.sum(n_ngrams), F.sum(n_ngrams * adjusted_count))
    )
    count_stats = dict(sums.collect())
    return {
        length: np.array(count_stats.get(length, [0] * 6))
        for length in range(1, order + 1)
    }


def _estimate_discounts(seen: Sequence[int]) -> np.ndarray:
    """Estimate discounts, indexed by adjusted count, from the number of n-grams with counts 1 to 4."""
    discounts = _FALLBACK_DISCOUNTS
    if all(seen):
        base = seen[0] / (seen[0] + 2 * seen[1])
        estimates = [k - (k + 1) * base * seen[k] / seen[k - 1] for k in (1, 2, 3)]
        if min(estimates) > 0:
            discounts = estimates
    return np.array([0.0, *discounts])


def _entries_to_arrow(sharding: Sharding, entries: Entries) -> pa.Table:
    return pa.table(
        {
            "key": sharding.keys(entries.grams),
            "length": np.full(len(entries.weights), len(entries.grams), np.int32),
            "weight": entries.weights,
            "count": entries.counts.astype(np.int64),
        }
    )


def _sharded_entries(counts: DataFrame, weighting: Weighting) -> DataFrame:
    def build_entries(shard: pa.Table) -> pa.Table:
        parts = weighting.entries(shard)
        return pa.concat_tables(
            _entries_to_arrow(weighting.sharding, entries) for _, entries in parts
        )

    return counts.groupBy("address").applyInArrow(build_entries, _ENTRIES_SCHEMA)


def _hot_windows(model: NgramModel, size: int) -> HotEntries:
    """Broadcast the weights of each shard's most frequent repeated windows, up to `size` in total."""
    weighting = model.weighting
    sharding = model.weighting.sharding

    def select_top_windows(shard: pa.Table) -> pa.Table:
        windows = bundles.unpack(shard, WINDOWS, sharding.width + 3)
        windows = windows[:, windows[-3] > 1]
        top = windows.take(
            np.argsort(-windows[-3])[: size // sharding.shards + 1], axis=1
        )
        weights, seen = Shard(weighting, shard).weigh(top[:-3])
        keys = arrays.hash_tuples(top[:-3])
        return pa.table(
            {"key": keys, "count": top[-3], "weight": weights, "seen": seen}
        )

    schema = "key long, count long, weight double, seen long"
    by_shard = [
        _filter_to_wave(model.counts, wave).groupBy("address") for wave in model.waves
    ]
    candidates = [
        materialize(shards.applyInArrow(select_top_windows, schema))
        for shards in by_shard
    ]
    return HotEntries(union_all(candidates), size)


def _route_lookups(
    windows: np.ndarray, hot: HotEntries
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's index in `hot` (-1 if absent) and a mask of those needing a shard lookup.

    A window whose pivot (second-to-last word) is unknown has zero weight and needs no lookup.
    """
    hot_idx = hot.find(arrays.hash_tuples(windows))
    return hot_idx, (hot_idx < 0) & (windows[-2] != UNKNOWN)


def _count_shard_lookups(
    docs: DataFrame, sharding: Sharding, hot: HotEntries
) -> np.ndarray:
    """Count the window lookups that each shard will receive."""

    def get_shard_ids(texts: pa.Array) -> pa.Array:
        shard_ids = []
        for block in iter_blocks(texts, _BLOCK_BYTES):
            windows, _ = sharding.windows(block, slice(0, sharding.shards))
            shard_ids.append(
                sharding.address(*windows[-3:-1])[_route_lookups(windows, hot)[1]]
            )
        return pa.array(np.concatenate(shard_ids))

    lookup_counts = count_items(docs, get_shard_ids, "long").toArrow()
    loads = np.zeros(sharding.shards, np.int64)
    loads[lookup_counts["key"].to_numpy()] = lookup_counts["count"].to_numpy()
    return loads


def _weigh(
    texts: DataFrame, model: NgramModel, hot: HotEntries, lanes: np.ndarray, wave: slice
) -> DataFrame:
    """Compute per-text subtotals for one wave, returning one bundle per page of texts.

    Lookups are sent in chunks, with each text identified by its index in the chunk. A chunk has a
    negative address, which groups its text metadata with the partial sums returned by the shards.
    Chunks vary between waves, but a page ID is derived from the page's position and texts, so it
    is stable across repeated scans.
    """
    weighting = model.weighting
    sharding = model.weighting.sharding

    def iter_pages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        page_id = _initial_page_id()
        for batch in batches:
            digests = arrays.from_binary(batch["digest"], "<i8")[0].reshape(-1, 2)
            for block in iter_blocks(batch["text"], _BLOCK_BYTES):
                windows, offsets = sharding.windows(block, wave)
                block_digests = digests[: len(block)].T
                digests = digests[len(block) :]
                page_id = _next_page_id(page_id, block_digests[0])
                yield windows, np.vstack(
                    [block_digests, page_id.repeat(len(block)), np.diff(offsets)]
                )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_id = _initial_page_id()
        weights = np.append(hot["weight"], 0.0)
        seen = np.append(hot["seen"], 0)
        for windows, metadata in bundles.coalesce_chunks(iter_pages(batches)):
            positions = np.arange(metadata.shape[1])
            chunk_id = _next_page_id(chunk_id, metadata[0])
            chunk_addr = chunk_id.item() | -(1 << 63)
            text_idx, (hot_idx, remote) = np.repeat(
                positions, metadata[-1]
            ), _route_lookups(windows, hot)
            yield bundles.pack(chunk_addr, _TEXTS, [positions, *metadata])
            yield _bundle_partial_sums(
                chunk_addr,
                text_idx[~remote],
                weights[hot_idx[~remote]],
                seen[hot_idx[~remote]],
            )
            lookups = np.vstack([text_idx, windows]).compress(remote, axis=1)
            shard_ids = sharding.address(*lookups[-3:-1])
            yield bundles.pack(
                shard_ids + sharding.shards * (chunk_addr % lanes)[shard_ids],
                chunk_addr,
                lookups,
            )

    def resolve_requests(
        key: tuple[pa.Scalar], requests: pa.Table, shard_counts: pa.Table
    ) -> pa.Table:
        if key[0].as_py() < 0 or not len(requests):
            return requests
        shard = Shard(weighting, shard_counts)
        return pa.Table.from_batches(
            _bundle_partial_sums(chunk_addr, lookups[0], *shard.weigh(lookups[1:]))
            for chunk_addr, lookups in bundles.iter_bundles(
                requests, sharding.width + 1
            )
        ).combine_chunks()

    replication = pa.table(
        {"address": np.arange(sharding.shards)[wave], "lanes": lanes[wave]}
    )
    salted_counts = (
        _filter_to_wave(model.counts, wave)
        .join(F.broadcast(texts.sparkSession.createDataFrame(replication)), "address")
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        .withColumn("address", F.col("address") + sharding.shards * F.col("lane"))
        .drop("lane")
    )
    requests = texts.mapInArrow(build_requests, bundles.SCHEMA).groupBy("address")
    responses = requests.cogroup(salted_counts.groupBy("address")).applyInArrow(
        resolve_requests, bundles.SCHEMA
    )
    return responses.groupBy("address").applyInArrow(
        lambda chunk_responses: _aggregate_subtotals(chunk_responses, wave),
        bundles.SCHEMA,
    )


def _initial_page_id() -> np.ndarray:
    return arrays.chain_hash(0, np.array([TaskContext.get().partitionId()]))


def _next_page_id(name: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Derive a task's next page ID by hashing the previous ID (`name`) with the ordered digests."""
    positions = np.arange(len(digests))
    return arrays.chain_hash(
        name, arrays.chain_hash(positions, digests).sum(keepdims=True)
    )


def _bundle_partial_sums(
    chunk_addr: int, text_idx: np.ndarray, weights: np.ndarray, seen: np.ndarray
) -> pa.RecordBatch:
    """Bundle per-text partial sums for a chunk. The windows must be sorted by `text_idx`."""
    offsets = np.append(np.flatnonzero(np.diff(text_idx, prepend=-1)), len(text_idx))
    sums = arrays.segment_sums(weights, offsets).view(np.int64), arrays.segment_sums(
        seen, offsets
    )
    return bundles.pack(
        chunk_addr, _SUMS, [text_idx[offsets[:-1]], np.diff(offsets), *sums]
    )


def _aggregate_subtotals(responses: pa.Table, wave: slice) -> pa.Table:
    """Aggregate the partial sums for each text in a chunk and bundle the results by page."""
    metadata = bundles.unpack(responses, _TEXTS, 5)
    _, *digests, page_ids, expected_windows = metadata.take(
        np.argsort(metadata[0]), axis=1
    )
    text_idx, windows, weights, seen = bundles.unpack(responses, _SUMS, 4)
    n_texts = metadata.shape[1]
    if not np.array_equal(np.bincount(text_idx, windows, n_texts), expected_windows):
        raise RuntimeError(
            "a retried task read other texts than before; score a stored table"
        )
    weights = np.bincount(text_idx, weights.view(np.float64), n_texts).astype(
        np.float64
    )
    columns = [
        expected_windows,
        weights.view(np.int64),
        np.bincount(text_idx, seen, n_texts).astype(np.int64),
    ]
    return pa.Table.from_batches(
        [bundles.pack(page_ids, wave.start, [*digests, *columns])]
    )


def _aggregate_totals(subtotals: Sequence[DataFrame]) -> DataFrame:
    """Sum `windows`, `weight` and `n_seen` per `digest` across waves, counting duplicate texts once."""
    n_waves = len(subtotals)
    names = ("windows", "weight", "n_seen")
    pages = union_all(subtotals).groupBy("address")
    merged = pages.applyInArrow(
        lambda page: _merge_page_totals(page, n_waves), _TOTALS_SCHEMA
    )
    deduplicated = merged.groupBy("digest", "wave").agg(
        *[F.max(name).alias(name) for name in names]
    )

    def sum_across_waves(name: str) -> Column:
        complete_total = F.max(F.when(F.col("wave") == _ALL_WAVES, F.col(name)))
        return F.coalesce(complete_total, F.sum(name)).alias(name)

    return deduplicated.groupBy("digest").agg(*map(sum_across_waves, names))


def _merge_page_totals(page: pa.Table, n_waves: int) -> pa.Table:
    """Return one row per text in a page, with its totals across all waves.

    If the input row order changes between scans, a page may appear in only some waves. Its texts
    then get one row for each `wave` that contains the page.
    """
    tags = page["tag"].unique().to_pylist()
    subtotals = (bundles.unpack(page, tag, 5) for tag in tags)
    aligned = np.stack(
        [columns[:, np.lexsort(columns[:2])] for columns in subtotals], axis=1
    )
    digests, sums = aligned[:2], [aligned[2], aligned[3].view(np.float64), aligned[4]]
    if len(tags) == n_waves:
        tags, digests, sums = (
            [_ALL_WAVES],
            digests[:, :1],
            [values.sum(axis=0) for values in sums],
        )
    windows, weights, seen = (values.ravel() for values in sums)
    offsets = 2 * np.arange(len(windows) + 1)
    return pa.table(
        {
            "digest": arrays.as_binary(digests.reshape(2, -1).T.ravel(), offsets),
            "wave": np.repeat(tags, digests.shape[-1]),
            "windows": windows,
            "weight": weights,
            "n_seen": seen,
        }
    )
