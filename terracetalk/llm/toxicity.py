"""Toxicity scoring from the likelihood ratio of a toxic and a non-toxic language model.

A text's evidence is its toxic minus its non-toxic log likelihood (see
:mod:`terracetalk.llm.kneser_ney`), normalised by length. A logistic calibration curve maps that to
a probability. The models overfit their training texts, so the curve is fitted out of fold: each
labelled text is scored by models trained without it.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terracetalk.llm.batches import sanitize_text
from terracetalk.llm.examples import deduplicate_examples
from terracetalk.llm.kneser_ney import (
    MAX_LOOKUP_ENTRIES,
    NgramTable,
    SmoothingConfig,
    fit_subsets,
    with_log_ratio,
)
from terracetalk.operators.joins import broadcast_if_small

# Added to every text's length, so that one ambiguous word does not mark a short text as toxic.
PRIOR_WORDS = 50
# The calibration curve is fitted to a histogram of the evidence with this bin width and range.
EVIDENCE_BIN_WIDTH = 0.001
EVIDENCE_RANGE = 5.0
# Standard deviations of the priors on the calibration slope and intercept.
CALIBRATION_PRIORS = (200.0, 10.0)
NEWTON_STEPS = 100

# Text counts per evidence bin and label.
Histogram = list[tuple[float, bool, int]]


@dataclass(frozen=True)
class FoldConfig:
    """Cross-validation settings. Examples are split into ``count`` folds by a hash of their text.

    Each held-out fold needs its own pair of models. The calibration curve has only two parameters,
    so only as many folds are scored as are needed to reach ``enough_texts``.
    """

    count: int = 3
    enough_texts: int = 5000

    def judged(self, num_examples: int) -> range:
        if self.count < 2 or self.enough_texts < 1:
            raise ValueError("the curve needs at least two folds and one text")
        return range(
            min(self.count, ceil(self.count * self.enough_texts / max(num_examples, 1)))
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Large ``log_ratios`` are read from scratch tables, which must still exist."""

    log_ratios: NgramTable
    slope: float
    intercept: float


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    smoothing: SmoothingConfig = SmoothingConfig(),
    few: int = MAX_LOOKUP_ENTRIES,
    folds: FoldConfig = FoldConfig(),
) -> ToxicityModel:
    """Train on all documents whose ``doc_id`` has a ``toxic`` label, 0 or 1, in ``labels``.

    Null labels and ids are ignored. Exact and near duplicates count as one example per label. If a
    class is missing, or no fold is predictive of another, every text scores the toxic base rate;
    with no examples at all, scores are near zero. Tables of more than ``few`` n-grams are joined
    instead of being copied to the tasks, which does not affect scores. The returned models are
    trained on all ``folds``.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    labelled = documents.select("doc_id", sanitize_text().alias("text")).join(
        broadcast_if_small(valid_labels), "doc_id"
    )
    examples = deduplicate_examples(labelled, "toxic")

    fold = F.pmod(F.xxhash64("text"), folds.count)
    holdout_filters = [fold == fold_id for fold_id in folds.judged(examples.count())]
    train_filters = [F.lit(True), *(~in_fold for in_fold in holdout_filters)]
    full_model, *fold_models = fit_subsets(examples, train_filters, smoothing, few)
    scored_folds = (
        with_log_ratio(examples.filter(in_fold), log_ratios, "sums")
        for in_fold, log_ratios in zip(holdout_filters, fold_models, strict=True)
    )
    return ToxicityModel(
        full_model,
        *_fit_calibration_curve(_build_histogram(reduce(DataFrame.union, scored_folds)))
    )


def with_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that the whole ``text`` is toxic.

    Each row is scored independently, regardless of its other columns, and an existing ``toxicity``
    column is replaced. A text that is null or has no letters has zero evidence.
    """
    scored = with_log_ratio(documents, model.log_ratios, "toxicity")
    log_odds = model.slope * _evidence("toxicity") + model.intercept
    # The explode stops Spark from recomputing the score for a downstream filter.
    return scored.withColumn("toxicity", F.explode(F.array(1 / (1 + F.exp(-log_odds)))))


def _evidence(sums_col: str) -> Column:
    return F.col(sums_col)["ratio"] / (F.col(sums_col)["words"] + PRIOR_WORDS)


def _build_histogram(scored: DataFrame) -> Histogram:
    evidence = F.greatest(
        F.least(_evidence("sums"), F.lit(EVIDENCE_RANGE)), F.lit(-EVIDENCE_RANGE)
    )
    return sorted(
        scored.groupBy(F.round(evidence / EVIDENCE_BIN_WIDTH), "toxic")
        .count()
        .collect()
    )


def _fit_calibration_curve(histogram: Histogram) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method, adding one non-toxic, zero-evidence example.

    A small sample can produce a negative slope by chance, which would rank the cleanest texts as
    most toxic. In that case only the intercept is fitted.
    """
    bins, labels, counts = np.array([*histogram, (0, False, 1)], float).T
    features = np.stack([bins * EVIDENCE_BIN_WIDTH, np.ones_like(bins)])
    penalty = np.diag(1 / np.square(CALIBRATION_PRIORS))

    def loss(weights: np.ndarray) -> float:
        log_odds = weights @ features
        log_loss = counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + weights @ penalty @ weights / 2

    weights = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(weights @ features / 2)) / 2
        gradient = features @ (counts * (probs - labels)) + penalty @ weights
        hessian = features * (counts * probs * (1 - probs)) @ features.T + penalty
        step = np.linalg.solve(hessian, gradient)
        weights = min((weights - step / 4**power for power in range(6)), key=loss)
    if weights[0] < 0 and bins.any():
        return _fit_calibration_curve(
            [(0, label, count) for _, label, count in histogram]
        )
    return float(weights[0]), float(weights[1])
