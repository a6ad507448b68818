"""Corpus preprocessing pipeline: filter, deduplicate, redact, resample and tokenize documents.

Each stage takes a SparkSession, the output of the previous stage, and the input directory. All
stages except the last preserve the input columns, regardless of their names. Empty input produces
empty output, null text is treated as an empty string, and text is never truncated.

This module belongs to `tradeloom.llm`.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm import bpe
from tradeloom.llm.corpus import default_vocabulary, fit_language_mixture, read_table
from tradeloom.llm.mixing import resample
from tradeloom.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tradeloom.llm.perplexity_filter import filter_by_perplexity, train_on_trusted
from tradeloom.llm.secret_scan import redact_secrets
from tradeloom.llm.words import small_batches
from tradeloom.session import build_session
from tradeloom.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop per-language perplexity outliers, using a model trained on the trusted documents.

    Tied and duplicate rows are kept or dropped together. If there are no trusted documents, all
    rows are kept.
    """
    with small_batches(spark):
        return filter_by_perplexity(
            docs, train_on_trusted(docs, read_table(spark, sf_dir, "labels"))
        )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ID.

    Null IDs sort last. Documents with no words are only deduplicated against identical rows.
    """
    with small_batches(spark):
        return drop_near_duplicates(
            docs, SimilarityConfig(shingle_words=5, similarity=0.8)
        )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every row and recompute `n_chars`. Null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample rows so that each language reaches its target token share.

    Duplicate rows get the same random draw. If there are no labelled documents, every row is kept
    exactly once.
    """
    with small_batches(spark):
        mixture = fit_language_mixture(docs, read_table(spark, sf_dir, "labels"))
        return materialize(resample(docs, mixture))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the `text` column with `token_ids` and `n_tokens`. Null text yields no tokens."""
    with small_batches(spark):
        encoded = bpe.encode(docs, bpe.build_encoder(docs, default_vocabulary()))
        n_tokens = F.size("token_ids").cast("long")
        return materialize(encoded.drop("text").withColumn("n_tokens", n_tokens))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("secret_scan", redact),
    ("mixing", mix_languages),
    ("bpe_encoding", tokenize),
]
# These stages end by sending all text through Python workers, so they materialize their own output
# while the small batch size is still in effect.
_MATERIALIZING_STAGES = (mix_languages, tokenize)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
        if stage not in _MATERIALIZING_STAGES:
            docs = materialize(docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args(argv)
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
