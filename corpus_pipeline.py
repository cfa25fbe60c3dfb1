"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes a session, the previous stage's output and the input table directory. All but the
last preserve the input schema. Each result is checkpointed as Parquet in the shared directory, so
losing an executor never recomputes an earlier stage. Stages process texts of any length without
truncation and pass extra columns through. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk import build_session
from terracetalk.llm import queries
from terracetalk.llm.batches import CHUNK_BYTES
from terracetalk.llm.language import train_language_model, with_language
from terracetalk.llm.line_dedup import drop_repeated_lines
from terracetalk.llm.simhash import drop_near_duplicates
from terracetalk.llm.toxicity import train_toxicity, with_toxicity
from terracetalk.storage.files import Folder
from terracetalk.storage.publishing import read_or_compute
from terracetalk.storage.scratch import IterationCheckpoint, working_tables

MIN_LANGUAGE_SCORE = 0.3
SEQUENCES = "sequences"
MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to use small Arrow batches, unless a batch size is already configured.

    Spark's default 64 MB batch is buffered several times per core, all of it off-heap. The setting
    must outlive the call because the result is evaluated lazily. :func:`run` and
    :func:`write_stages` reset it.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        _set_default_arrow_batch_size(spark)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not. Keep all rows if there are no labels.

    Null or empty text contributes no signal. Duplicate rows and null ids are scored normally.
    """
    labels = queries.read_table(spark, sf_dir, "labels").filter(~queries.held_out())
    scored = with_toxicity(_wrap_in_struct(docs), train_toxicity(docs, labels))
    return scored.filter(F.col("toxicity") < queries.TOXICITY_THRESHOLD).select(
        "document.*"
    )


@in_small_batches
def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no corpus language, and fill null ``lang`` with the prediction.

    Text without letters is always dropped. If no document has a language label, all other rows are
    kept. Duplicate rows and null ids are scored normally.
    """
    model = train_language_model(docs.filter(~queries.held_out()))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    identified = with_language(_wrap_in_struct(docs), model).filter(
        F.col("lang_score") >= MIN_LANGUAGE_SCORE
    )
    document = F.col("document").withField(
        "lang", F.coalesce("document.lang", "lang_pred")
    )
    return identified.select(document.alias("document")).select("document.*")


@in_small_batches
def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long runs of lines, keeping the first occurrence, and recompute ``n_chars``.

    No rows are dropped. Null text stays null, and duplicate rows receive the same edits.
    """
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("text").cast("long"))
    deduplicated = drop_repeated_lines(_wrap_in_struct(docs))
    return deduplicated.select(document.alias("edited")).select("edited.*")


@in_small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and drop duplicate rows.

    Texts are compared both before and after line deduplication. Null and empty texts form a single
    cluster, and null ids sort last.
    """
    original_docs = queries.read_table(spark, sf_dir, "documents")
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE, original_docs
    )


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in the training sequences.

    Null or empty text yields only the end token. Null ids are included, and duplicate rows are
    packed once.
    """
    return queries.pack_documents(docs, queries.load_corpus_codec())


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("line_dedup", drop_repeated_passages),
    ("simhash_near_dedup", keep_one_of_each),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the token placements."""
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint(spark)
    for _, stage in STAGES:
        with _stage_scope(spark):
            docs = checkpoint.replace(stage(spark, docs, sf_dir))
    return docs


def write_stages(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Like :func:`run`, but write one table named after each stage. Reruns skip completed stages.

    A final ``sequences`` table holds the token ids of each packed sequence, ready for training.
    """
    tables = [queries.read_table(spark, sf_dir, "documents")]
    output = Folder(spark, output_dir)
    for name, stage in STAGES:
        tables.append(
            _materialize_stage(
                spark, output, name, partial(stage, spark, tables[-1], sf_dir)
            )
        )
    *_, docs, placements = tables
    _materialize_stage(
        spark, output, SEQUENCES, partial(_build_sequences, docs, placements)
    )


def _materialize_stage(
    spark: SparkSession, output: Folder, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    with _stage_scope(spark):
        return read_or_compute(spark, output, name, compute)


@contextmanager
def _stage_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the stage's temporary tables and restore the Arrow batch size setting on exit."""
    was_unset = spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None
    try:
        with working_tables(spark):
            yield
    finally:
        if was_unset:
            spark.conf.unset(MAX_BATCH_BYTES_CONF)


def _build_sequences(docs: DataFrame, placements: DataFrame) -> DataFrame:
    _set_default_arrow_batch_size(docs.sparkSession)
    return queries.build_training_sequences(
        docs, placements, queries.load_corpus_codec()
    )


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, CHUNK_BYTES)


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct so operator output cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table for each stage")
    args = parser.parse_args()
    write_stages(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
