"""Predict whether a link's first sentiment label will change when it is rescored."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.labels import LABELS
from terracetalk.models.linear import fit_probability
from terracetalk.operators.labels import get_first_and_last_labels
from terracetalk.sources.tables import Source, open_tables
from terracetalk.storage.scratch import materialize
from terracetalk.windows import as_utc


def label_flip_model(
    spark: SparkSession, source: Source, train_before: datetime
) -> DataFrame:
    """Predict the flip probability for each link first scored at or after ``train_before``.

    The model is trained on earlier links that were rescored, with only the first label and its
    confidence as features. ``flipped`` is the actual outcome, or null for a link scored only once.
    """
    flipped = F.when(F.col("rescored"), F.col("first.label") != F.col("last.label"))
    links = materialize(
        get_first_and_last_labels(open_tables(spark, source).sentiments).select(
            "link_id",
            F.col("first.label").alias("first_label"),
            "first.confidence",
            flipped.alias("flipped"),
            (F.col("first.scored_at") < F.lit(as_utc(train_before))).alias("early"),
        )
    )
    raw_confidence = F.col("confidence")
    # Some confidence values are percentages, and 0 means missing.
    confidence = F.when(
        (raw_confidence > 0) & (raw_confidence <= 1), raw_confidence
    ).when(raw_confidence.between(1, 100), raw_confidence / 100)
    features = [
        confidence,
        confidence.isNull(),
        *(F.col("first_label") == x for x in LABELS),
    ]
    training = links.filter(F.col("early") & F.col("flipped").isNotNull())
    probability = fit_probability(training, "flipped", features).alias(
        "flip_probability"
    )
    return links.filter(~F.col("early")).select(
        "link_id", "first_label", "flipped", probability
    )
