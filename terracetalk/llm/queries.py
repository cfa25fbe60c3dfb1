"""Queries that run each operator with production settings on the full tables in a data directory.

The directory contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Where a
result can be expressed in SQL, the equivalent DuckDB query is defined next to the function.
"""

import os
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.llm.ball_tree import top_inner_products
from terracetalk.llm.bpe import Codec, load_codec, with_round_trip, with_token_ids
from terracetalk.llm.collision_search import nearest_neighbours
from terracetalk.llm.collocations import (
    score_collocations,
    build_phrase_graph,
    top_collocations,
)
from terracetalk.llm.language import train_language_model, with_language
from terracetalk.llm.licences import load_common_licences, scan_licences
from terracetalk.llm.line_dedup import drop_repeated_lines
from terracetalk.llm.packing import (
    fill_sequences,
    pack_sequences,
    compute_sequence_costs,
)
from terracetalk.llm.sharding import assign_shards, link_duplicates
from terracetalk.llm.simhash import find_near_duplicate_groups
from terracetalk.llm.toxicity import train_toxicity, with_toxicity
from terracetalk.storage.scratch import store

SHARDS = 24
ROW_OVERHEAD_BYTES = 8
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_TEXT = "<|endoftext|>"
DOCUMENT_KEYS = ("doc_id", "text_hash")
MAX_COLLOCATIONS = 2000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set reserved for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def load_corpus_codec(tokenizer_dir: str | None = None) -> Codec:
    """Load the corpus tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return load_codec(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = SHARDS
) -> DataFrame:
    """Assign documents to size-balanced shards, co-locating duplicates, and checksum each text."""
    text = F.coalesce("text", F.lit(""))
    manifest = store(
        read_table(spark, data_dir, "documents").select(
            "doc_id",
            (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64("text").alias("text_hash"),
        )
    )
    links = link_duplicates(manifest, F.struct("size", "text_crc32", "text_hash"))
    return assign_shards(manifest.drop("text_hash"), links, n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


INNER_PRODUCT_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 50 = 0 AND c.vec_id <> q.vec_id
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def inner_product_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 5 inner-product matches for every 50th vector, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5, scale=256
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long runs of lines from each document if they also occur earlier in the corpus."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained on the non-holdout labels."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return with_toxicity(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 approximate nearest neighbours of every 100th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence whose text each document matches, and the licences it declares."""
    return scan_licences(
        read_table(spark, data_dir, "documents"), load_common_licences(spark)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language using a model trained on the non-holdout documents."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~held_out()))
    return with_language(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    schema = "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>"
    return (
        with_round_trip(documents, load_corpus_codec(tokenizer_dir))
        .select(
            "doc_id", F.arrow_udf(_digest_tokens, schema)("tokens").alias("digests")
        )
        .select("doc_id", "digests.*")
    )


def _digest_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for tokens in batches:
        ids, decoded = tokens.flatten()
        columns = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [
                sha256(row.values.to_numpy().astype("<u4")).hexdigest() for row in ids
            ],
            "decoded_sha256": [
                sha256(text.as_buffer()).hexdigest() for text in decoded
            ],
        }
        yield pa.record_batch(columns).to_struct_array()


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's placements in training sequences of 512 to 8,192 tokens."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), load_corpus_codec(tokenizer_dir)
    )


def pack_documents(documents: DataFrame, codec: Codec) -> DataFrame:
    """Pack each document's tokens plus an end-of-text token, so empty documents are placed too.

    ``text_hash`` distinguishes different texts that share an id or have a null id.
    """
    counts = _tokenize_documents(documents, codec).withColumn(
        "n_tokens", F.size("ids") + 1
    )
    return pack_sequences(counts, compute_sequence_costs(), keys=DOCUMENT_KEYS)


def build_training_sequences(
    documents: DataFrame, placements: DataFrame, codec: Codec
) -> DataFrame:
    """Build the sequences planned by :func:`pack_documents`, padded with end-of-text tokens."""
    eot_id = codec.special_ids[END_OF_TEXT]
    tokenized = _tokenize_documents(documents, codec).withColumn(
        "ids", F.array_append("ids", eot_id)
    )
    return fill_sequences(placements, tokenized, eot_id, DOCUMENT_KEYS)


def _tokenize_documents(documents: DataFrame, codec: Codec) -> DataFrame:
    text_hash = F.xxhash64("text").alias("text_hash")
    return with_token_ids(documents, codec).select("doc_id", text_hash, "ids")


LEADING_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces
), occurrences AS (
    SELECT lang,
           unnest(list_transform(range(1, len(w) - size + 2), lambda i: w[i:i + size - 1])) AS w
    FROM worded, (VALUES (1), (2), (3)) sizes (size)
), counts AS MATERIALIZED (
    SELECT lang, w, count(*) AS f FROM occurrences GROUP BY ALL
), nested AS (
    SELECT lang, unnest([w[1:2], w[2:3]]) AS w, f FROM counts WHERE len(w) = 3 AND f >= 10
), cuts AS (
    SELECT c.lang, c.w, c.f AS a, unnest(range(1, len(c.w))) AS k
    FROM counts c ANTI JOIN nested n ON n.lang = c.lang AND n.w = c.w AND 100 * n.f >= 50 * c.f
    WHERE c.f >= 10
), scored AS (
    SELECT c.lang, array_to_string(c.w, ' ') AS phrase, a, x.f AS l, y.f AS r,
           (1000000::HUGEINT * a * a // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.w = c.w[:k]
    JOIN counts y ON y.lang = c.lang AND y.w = c.w[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.w ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(w) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def leading_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word phrases per language, ranked by cohesion score.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    lowest-scoring split, and ``n`` is the language's total word count.
    """
    scored = score_collocations(
        build_phrase_graph(read_table(spark, data_dir, "documents"))
    )
    column_aliases = {
        "count": "a",
        "left_count": "l",
        "right_count": "r",
        "total_words": "n",
    }
    top_phrases = top_collocations(scored, MAX_COLLOCATIONS).withColumnsRenamed(
        column_aliases
    )
    return top_phrases.select(
        "lang", "rank", "phrase", *column_aliases.values(), "score"
    )
