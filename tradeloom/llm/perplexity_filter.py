"""Filter out documents with high perplexity for their language under a model of trusted text."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import kneser_ney, quantile_sketch
from tradeloom.llm.kneser_ney import NgramModel
from tradeloom.llm.rows import join_to_docs, labelled_texts, text_hash
from tradeloom.operators.frames import join_null_safe
from tradeloom.sources.scratch import materialize

# The threshold is inclusive, so to reject a perplexity it must be lower by more than rounding error.
_JUST_BELOW_ONE = 1 - 1e-6


@dataclass(frozen=True)
class PerplexityCutoff:
    """Settings for the threshold: `margin` times the `quantile` of a language's perplexities.

    By default, a text is rejected if its cross-entropy exceeds the median by more than two bits per
    token. A clean language therefore keeps its documents, while a noisy one has its low-quality
    texts removed as long as they make up less than half of it. A single rare word can dominate the
    perplexity of a short text, so short texts are allowed the same total excess bits as a text of
    `short_tokens` tokens. For texts of two or more words, this allowance is capped just below the
    perplexity of the same number of unknown words. A margin of 1 drops a fixed fraction instead.

    The quantile should reflect unseen text. Identical texts count once, and a text is excluded if
    more than `max_seen_share` of its highest-order n-grams were seen in training: the model has
    memorized it, and many copies would make all other texts look like outliers. Excluded texts are
    still evaluated. A language with only excluded texts has no threshold.
    """

    quantile: float = 0.5
    margin: float = 4.0
    short_tokens: int = 20
    max_seen_share: float = 0.9

    def __post_init__(self):
        if not 0 < self.quantile <= 1 or self.margin < 1:
            raise ValueError(
                "the quantile must lie in (0, 1], and the margin be at least 1"
            )


def train_on_trusted(docs: DataFrame, labels: DataFrame, order: int = 3) -> NgramModel:
    """Train an n-gram model on all documents labelled with `quality` 1 and not labelled `toxic`.

    Null labels are ignored, and IDs with conflicting labels are excluded.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        (F.min("quality") == 1).alias("good"),
        F.max("toxic").eqNullSafe(1).alias("toxic"),
    )
    trusted_ids = doc_labels.where(F.col("good") & ~F.col("toxic")).select("doc_id")
    return kneser_ney.train(labelled_texts(docs, trusted_ids, max_rows=None), order)


def evaluate_perplexity(
    docs: DataFrame, model: NgramModel, cutoff: PerplexityCutoff = PerplexityCutoff()
) -> DataFrame:
    """Return one row per document with `doc_id`, `lang`, its scores, `threshold` and `kept`.

    Documents exactly at the threshold are kept, as are all documents in a language without one.
    Null is treated as a separate language. Null or empty texts are scored as a single end token,
    duplicate rows get the same result, and a model trained on no text keeps everything.
    """
    return _apply_cutoff(docs, model, cutoff).drop("text_hash")


def filter_by_perplexity(
    docs: DataFrame, model: NgramModel, cutoff: PerplexityCutoff = PerplexityCutoff()
) -> DataFrame:
    """Return the rows that `evaluate_perplexity` keeps, unchanged and including duplicates."""
    join_keys = _row_keys()
    rejected_keys = (
        _apply_cutoff(docs, model, cutoff)
        .where(~F.col("kept"))
        .select(*join_keys)
        .distinct()
    )
    return join_to_docs(docs, materialize(rejected_keys), join_keys, "left_anti")


def _row_keys() -> dict[str, Column]:
    return {"doc_id": F.col("doc_id"), "lang": F.col("lang"), "text_hash": text_hash()}


def _apply_cutoff(
    docs: DataFrame, model: NgramModel, cutoff: PerplexityCutoff
) -> DataFrame:
    passthrough_cols = [key.alias(name) for name, key in _row_keys().items()]
    scored = materialize(kneser_ney.score(docs, model, passthrough_cols))
    with_baseline = join_null_safe(
        scored, materialize(_baseline_perplexity(scored, cutoff)), ["lang"], "left"
    )
    length_factor = F.greatest(cutoff.short_tokens / F.col("n_tokens"), F.lit(1.0))
    unknown_perplexity_ratio = kneser_ney.unknown_perplexity(
        model, F.col("n_tokens")
    ) / F.col("usual")
    max_margin = F.when(
        F.col("n_tokens") > 2,
        F.greatest(_JUST_BELOW_ONE * unknown_perplexity_ratio, F.lit(cutoff.margin)),
    )
    threshold = F.col("usual") * F.least(
        F.pow(F.lit(cutoff.margin), length_factor), max_margin
    )
    is_kept = F.coalesce(F.col("perplexity") <= threshold, F.lit(True))
    return with_baseline.withColumns({"threshold": threshold, "kept": is_kept}).drop(
        "usual"
    )


def _baseline_perplexity(scored: DataFrame, cutoff: PerplexityCutoff) -> DataFrame:
    """Compute each language's baseline (`usual`) perplexity quantile over distinct unseen texts."""
    unseen = scored.where(F.col("n_seen") <= cutoff.max_seen_share * F.col("n_tokens"))
    distinct_texts = unseen.groupBy("lang", "text_hash").agg(
        F.min("perplexity").alias("perplexity")
    )
    sketches = quantile_sketch.sketch(distinct_texts, ["lang"], "perplexity")
    return quantile_sketch.quantiles(
        sketches, ["lang"], {"usual": cutoff.quantile}
    ).drop("count")
