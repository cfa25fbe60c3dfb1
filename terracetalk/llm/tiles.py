"""Top-k search of a set of queries against all vectors, in tiles of bounded size.

Vectors are hash-partitioned into shards by id, so identical vectors cause no skew. A tile pairs one
shard with one block of queries. Each query first searches a single shard, then the others in
progressively larger waves. After each wave, its k-th best score so far is passed to the remaining
shards as a pruning threshold. Nothing is broadcast or collected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from terracetalk.operators.ordering import top_n_per_group
from terracetalk.storage.scratch import IterationCheckpoint, store

WAVE_GROWTH = 16


@dataclass(frozen=True)
class TilingConfig:
    """Average number of vectors and queries per tile."""

    shard_rows: int = 8192
    block_rows: int = 4096


@dataclass(frozen=True)
class Tile:
    """A shard's vectors and a block's queries, each sorted by id.

    ``shared_scores`` has each query's k-th best score in other shards, or the worst possible one.
    """

    ids: np.ndarray
    vectors: np.ndarray
    query_ids: np.ndarray
    queries: np.ndarray
    shared_scores: np.ndarray


Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchMethod:
    """``search(tile, k)`` returns the query indices, vector indices and scores of the top hits."""

    search: Callable[[Tile, int], Hits]
    worst_score: np.generic
    highest_first: bool


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` (as doubles), dropping rows with null, NaN or inf."""
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>"))
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return vectors.where(F.col("vec_id").isNotNull() & is_finite)


def search_in_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    method: SearchMethod,
    tiling: TilingConfig,
) -> DataFrame:
    """Return the top ``k`` vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ties are broken by smallest id. A query is compared only with vectors of the same dimension.
    Duplicate ids are resolved by keeping the lexicographically smallest vector.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vectors = _deduplicate_by_id(vectors)
    queries = _deduplicate_by_id(queries).toDF("query_id", "query")
    num_shards = max(1, ceil(vectors.count() / tiling.shard_rows))
    num_queries = queries.count()
    score_type = pa.from_numpy_dtype(method.worst_score.dtype)
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )
    sort_order = [F.desc("score") if method.highest_first else F.asc("score"), "vec_id"]

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_tile(shard, block, k, method, schema)

    checkpoint = IterationCheckpoint(vectors.sparkSession)
    top_k = None
    for wave in _iter_waves(num_shards):
        num_blocks = max(
            1, ceil(num_queries * len(wave) / num_shards / tiling.block_rows)
        )
        tiled_vectors = vectors.withColumns(
            {
                "shard": F.pmod(F.xxhash64("vec_id"), num_shards),
                "block": _explode_range(range(num_blocks)),
                "length": F.size("embedding"),
            }
        )
        tiled_queries = _assign_queries_to_tiles(
            _with_kth_score(queries, top_k, k), wave, num_shards, num_blocks
        )
        tile_keys = ("shard", "block", "length")
        tiles = tiled_vectors.groupBy(*tile_keys).cogroup(
            tiled_queries.groupBy(*tile_keys)
        )
        hits = tiles.applyInArrow(search, from_arrow_schema(schema))
        if top_k is not None:
            hits = hits.unionByName(top_k.drop("position"))
        top_k = checkpoint.replace(top_n_per_group(hits, ["query_id"], sort_order, k))
    return top_k.select(
        "query_id", F.col("position").cast("int").alias("rank"), "vec_id", "score"
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    by_id = df.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return store(by_id.agg(F.min("embedding").alias("embedding")))


def _iter_waves(num_shards: int) -> Iterator[range]:
    """Yield the shards to search in each wave, as offsets from a query's first shard."""
    start, stop = 0, 1
    while start < num_shards:
        yield range(start, min(stop, num_shards))
        start, stop = stop, stop * WAVE_GROWTH


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]).cast("long"), F.lit(values[-1])))


def _with_kth_score(queries: DataFrame, top_k: DataFrame | None, k: int) -> DataFrame:
    if top_k is None:
        return queries.withColumn("score", F.lit(None).cast("long"))
    kth_scores = top_k.where(F.col("position") == k).select("query_id", "score")
    return queries.join(kth_scores, "query_id", "left")


def _assign_queries_to_tiles(
    queries: DataFrame, wave: range, num_shards: int, num_blocks: int
) -> DataFrame:
    first_shard = F.pmod(F.xxhash64("query_id"), num_shards)
    return queries.withColumn("step", _explode_range(wave)).withColumns(
        {
            "shard": (first_shard + F.col("step")) % num_shards,
            "block": F.pmod(F.xxhash64("query_id", F.lit("block")), num_blocks),
            "length": F.size("query"),
        }
    )


def _search_tile(
    vectors: pa.Table,
    queries: pa.Table,
    k: int,
    method: SearchMethod,
    schema: pa.Schema,
) -> pa.Table:
    if not len(vectors) or not len(queries):
        return schema.empty_table()
    vectors = vectors.sort_by("vec_id")
    queries = queries.sort_by("query_id")
    shared_scores = (
        queries["score"]
        .cast(schema.field("score").type)
        .fill_null(method.worst_score.item())
    )
    tile = Tile(
        vectors["vec_id"].to_numpy(),
        _to_matrix(vectors["embedding"]),
        queries["query_id"].to_numpy(),
        _to_matrix(queries["query"]),
        shared_scores.to_numpy(),
    )
    query_indices, vector_indices, scores = method.search(tile, k)
    return pa.table(
        [tile.query_ids[query_indices], tile.ids[vector_indices], scores], schema=schema
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), len(vectors[0]))
