"""A naive Bayes classifier that computes a posterior distribution over domains for each text."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import arrays
from tradeloom.llm.rows import labelled_texts
from tradeloom.llm.words import Words, map_blocks

# Number of hashed word features. At the maximum number of domains, the model takes 32 MB.
_NUM_FEATURES = 1 << 16
_MAX_DOMAINS = 64
# Interpolation weight of the background distribution, which weights all domains equally.
_SMOOTHING = 0.02


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model holding per-domain feature log likelihoods and log priors."""

    domains: tuple[str, ...]
    log_likelihoods: Broadcast
    log_priors: np.ndarray
    evidence_words: float

    def membership(self, text: Column | str = "text") -> Column:
        """Return a struct of the text's word count (`n_tokens`) and domain `posteriors`.

        Naive Bayes is overconfident on long texts, so the log likelihood is tempered to that of at
        most `evidence_words` average words. Mixed-domain texts therefore get partial membership in
        each domain. Null or empty text gets the priors.
        """
        return map_blocks(
            text, self._classify, "n_tokens long, posteriors array<double>"
        )

    def _classify(self, texts: pa.Array) -> pa.Array:
        features, offsets = _hash_features(texts)
        counts = np.diff(offsets)
        tempering = self.evidence_words / np.maximum(counts, self.evidence_words)
        scores = np.tile(self.log_priors, (len(counts), 1))
        for domain, log_likelihoods in enumerate(self.log_likelihoods.value):
            scores[:, domain] += tempering * arrays.segment_sums(
                log_likelihoods[features], offsets
            )
        odds = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
        posteriors = odds / odds.sum(axis=1, keepdims=True)
        return arrays.as_struct(
            n_tokens=counts, posteriors=arrays.rows_as_lists(posteriors)
        )


def train_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    domains: Sequence[str],
    max_examples: int | None = None,
    evidence_words: float = 2.0,
) -> DomainClassifier:
    """Train a classifier on the documents whose `domain` in `labels_df` is one of `domains`.

    All labels are used unless `max_examples` is set, in which case they are sampled by hash. Null
    labels and labels outside `domains` are ignored. Domains with no labelled words are dropped.
    """
    if not 0 < len(domains) <= _MAX_DOMAINS:
        raise ValueError(f"there must be 1 to {_MAX_DOMAINS} domains")
    domain_index = (F.array_position(F.lit(list(domains)), F.col("domain")) - 1).alias(
        "domain"
    )
    indexed_labels_df = labels_df.select("doc_id", domain_index).where(
        F.col("domain") >= 0
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        return arrays.as_lists(*_hash_features(texts))

    feature = F.explode(map_blocks("text", extract_features, "array<int>")).alias(
        "feature"
    )
    examples_df = labelled_texts(docs_df, indexed_labels_df, max_examples).select(
        "domain", feature
    )
    count_table = examples_df.groupBy("domain", "feature").count().toArrow()
    counts = np.zeros((len(domains), _NUM_FEATURES))
    counts[count_table["domain"].to_numpy(), count_table["feature"].to_numpy()] = (
        count_table["count"].to_numpy()
    )

    totals = counts.sum(axis=1)
    observed_domains = np.flatnonzero(totals)
    feature_probs = counts[observed_domains] / totals[observed_domains, None]
    background_probs = (feature_probs.sum(axis=0) + 1 / _NUM_FEATURES) / (
        len(observed_domains) + 1
    )
    log_likelihoods = np.log(
        (1 - _SMOOTHING) * feature_probs + _SMOOTHING * background_probs
    )
    return DomainClassifier(
        tuple(domains[i] for i in observed_domains),
        docs_df.sparkSession.sparkContext.broadcast(log_likelihoods),
        np.log(totals[observed_domains] / totals.sum()),
        evidence_words,
    )


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, lower=True)
    return (words.hashes & (_NUM_FEATURES - 1)).astype(np.int32), words.offsets
