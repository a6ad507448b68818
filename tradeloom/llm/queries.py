"""Predefined corpus queries, each applying one operator to a full table in an input folder.

Queries that can be expressed in SQL have an equivalent DuckDB statement, used as a test reference.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm import bpe, vector_search
from tradeloom.llm.corpus import (
    LANGUAGE_WEIGHTS,
    default_vocabulary,
    fit_language_mixture,
    read_table,
)
from tradeloom.llm.likelihood import score_likelihood
from tradeloom.llm.mixing import assign_rates
from tradeloom.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tradeloom.llm.perplexity_filter import evaluate_perplexity, train_on_trusted
from tradeloom.llm.quality_rules import apply_quality_rules
from tradeloom.llm.repeated_text import remove_repeats
from tradeloom.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from tradeloom.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return bpe.round_trip(docs, bpe.build_encoder(docs, default_vocabulary())).select(
        "doc_id",
        (F.length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its group's rules."""
    return apply_quality_rules(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's language posteriors, fitted sampling rate and sampled copy count."""
    docs = read_table(spark, folder, "documents")
    mixture = fit_language_mixture(docs, read_table(spark, folder, "labels"))
    domains = F.lit(list(mixture.classifier.domains)).cast("array<string>")
    posterior_by_domain = F.map_from_arrays(domains, "posteriors")
    top_domain_index = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    return assign_rates(docs, mixture).select(
        "doc_id",
        "source",
        F.get(domains, top_domain_index).alias("domain"),
        *[
            F.zeroifnull(posterior_by_domain[lang]).alias(f"p_{lang}")
            for lang in LANGUAGE_WEIGHTS
        ],
        "n_tokens",
        "rate",
        "copies",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by pattern, a digest of those matches, and all findings."""
    kinds = [pattern.kind for pattern in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(
            _format_spans(filter_by_kind(*kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans("secrets", "kind", "start", "end").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity of three-word shingles."""
    docs = read_table(spark, folder, "documents")
    return find_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, similarity=0.85)
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's URL host and path, with its matching rule and verdict under `URL_RULES`."""
    classified = classify_urls(read_table(spark, folder, "pages"), URL_RULES)
    return classified.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = """
WITH rules(verdict, site, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           rtrim(split_part(split_part(host, '@', -1), ':', 1), '.') AS plain_host
    FROM pages
),
fits AS (
    SELECT *,
           (SELECT max_by(rules, length(site || prefix)) FROM rules
            WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS exact,
           (SELECT max_by(verdict, length(site || prefix)) FROM rules
            WHERE ends_with('.' || plain_host, '.' || site)
              AND starts_with(if(path = '', '/', path), prefix)) AS plain_verdict
    FROM parts
)
SELECT page_id, host, path, exact.site || exact.prefix AS rule,
       coalesce(exact.verdict, plain_verdict, 'allow') AS verdict
FROM fits
"""


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it is kept."""
    docs = read_table(spark, folder, "documents")
    return evaluate_perplexity(
        docs, train_on_trusted(docs, read_table(spark, folder, "labels"))
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five other embeddings by inner product for each id divisible by 50."""
    vector = vector_search.quantize(F.col("embedding"), 256).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector)
    queries = vectors.where(F.col("vec_id") % 50 == 0)
    return vector_search.top_k(vector_search.build_index(vectors), queries, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_dot_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5
"""


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's likelihood under models trained on six sevenths of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_likelihood(read_table(spark, folder, "documents"), held_out)


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's deduplicated text and the duplicate spans removed from it."""
    lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    removed_chars = F.aggregate(
        lengths, F.lit(0).cast("long"), lambda acc, length: acc + length
    )
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("removed").cast("long").alias("n_removed"),
        removed_chars.alias("removed_chars"),
        _format_spans("removed", "start", "end").alias("removed"),
        "text",
    )


def _format_spans(spans: Column | str, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *[span[field] for field in fields])
    )
    return F.array_join(formatted, ",")
