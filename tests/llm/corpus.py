"""Small test corpora. All words, languages and insults in them are synthetic."""

import random
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.sources.literals import create_literal_df

SYLLABLES = {
    "aa": "ka lo mi ne tu ra si po ve da".split(),
    "bb": "schu ber ung ach tzö pfl ein gew ißt keit".split(),
    "cc": "жи ло ва ну ще ду пра сто мы хе".split(),
}
INSULTS = ("grobnix", "zarfwit", "quonkle")

# Column names that collide with the operators' internal columns or need special handling.
CLASHING_NAMES = (
    *(
        "row",
        "document",
        "key",
        "hash",
        "count",
        "position",
        "fingerprint",
        "root",
        "spans",
    ),
    *(
        "bucket",
        "before",
        "linked",
        "group",
        "total",
        "digest",
        "block",
        "length",
        "a.b c",
    ),
)


def words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, language: str = "aa", toxic: bool = False
) -> str:
    tokens = words(rng, num_words, language)
    if toxic:
        for index in rng.sample(range(num_words), max(2, num_words // 25)):
            tokens[index] = rng.choice(INSULTS)
    return " ".join(tokens).capitalize() + "."


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(2)


def vectors(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    rows = (
        (vec_id, vec.tolist() if isinstance(vec, np.ndarray) else vec)
        for vec_id, vec in rows
    )
    return create_literal_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).coalesce(2)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*", *(F.lit("own").alias(name) for name in (*CLASHING_NAMES, *extra_names))
    )
