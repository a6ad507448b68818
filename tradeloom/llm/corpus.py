"""Corpus table loading and default settings shared by the queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm.domains import train_classifier
from tradeloom.llm.mixing import Mixture, fit_mixture, validate_mixture_targets
from tradeloom.llm.vocabulary import Vocabulary
from tradeloom.sources.locations import Location

TOKENIZER_FILE = "byte_bpe_50k.json"

# Target share of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` in `corpus_dir`."""
    return spark.read.parquet(
        (Location(spark, str(corpus_dir)) / f"{name}.parquet").escaped
    )


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def fit_language_mixture(docs_df: DataFrame, labels_df: DataFrame) -> Mixture:
    """Fit sampling rates that rebalance the corpus to `LANGUAGE_WEIGHTS`.

    A language classifier is trained on all documents with `quality` 1 in `labels_df`. Documents are
    then classified by text rather than by tag, and multilingual ones count towards each language.
    Low-resource languages are upsampled without limit. Raises if no rates can meet the weights.
    """
    high_quality_df = labels_df.where(F.col("quality") == 1).select("doc_id")
    examples_df = docs_df.select("doc_id", F.col("lang").alias("domain")).join(
        high_quality_df, "doc_id", "semi"
    )
    classifier = train_classifier(docs_df, examples_df, list(LANGUAGE_WEIGHTS))
    return validate_mixture_targets(fit_mixture(docs_df, classifier, LANGUAGE_WEIGHTS))
