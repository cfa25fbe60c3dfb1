"""Approximate nearest neighbours by collision-counting LSH (Gan et al., 2012; Huang et al., 2015).

Each shard is indexed by one sorted array per random projection. A vector collides with a query in
a projection if it falls within a window around the query's projected value. Nearby vectors collide
often, so exact distances are computed only for those that reach a collision threshold. The windows
widen with the search radius (virtual rehashing) until the radius covers the k-th neighbour. That
distance is shared across shards (see :mod:`terracetalk.llm.tiles`).

Collisions are counted for a batch of queries at once. Each window is a bitmap with one bit per
vector, and the bitmaps of all projections are summed by bit-sliced addition, 64 vectors per word.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import ceil, comb, erf, sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracetalk.llm.tiles import (
    Hits,
    SearchMethod,
    Tile,
    TilingConfig,
    filter_finite_vectors,
    search_in_tiles,
)

QUERIES_PER_PASS = 128
# Each sorted array is divided into this many steps; windows are rounded outward to whole steps.
WINDOW_STEPS = 256
# Once the k-th distance is bounded, the radius skips ahead to this many growth steps below it.
GROWTHS_BELOW_BOUND = 2
# That bound comes from the vectors with the most collisions, this many per requested neighbour.
CANDIDATES_PER_NEIGHBOUR = 4
# Window padding relative to the query's norm, so that rounding never excludes its duplicates.
ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class LshConfig:
    """Settings for the LSH index.

    A window extends ``half_width`` times the radius on each side of the query, and the radius grows
    by a factor of ``growth``. A vector exactly at the radius misses the collision threshold with a
    probability of about ``miss_rate``; the probability is much lower for closer vectors.
    """

    projections: int = 128
    half_width: float = 1.4
    growth: float = 1.5
    miss_rate: float = 0.1
    seed: int = 0

    def threshold(self) -> int:
        hit_prob = erf(self.half_width / sqrt(2))
        trials = self.projections
        pmf = (
            comb(trials, n) * hit_prob**n * (1 - hit_prob) ** (trials - n)
            for n in range(trials + 1)
        )
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))

    def directions(self, dim: int) -> np.ndarray:
        """Generate random directions in orthogonal blocks to reduce collision count variance."""
        rng = np.random.default_rng(self.seed)
        block_size = min(dim, self.projections)
        blocks = [
            np.linalg.qr(rng.standard_normal((dim, block_size))).Q.T
            for _ in range(ceil(self.projections / block_size))
        ]
        return np.vstack(blocks)[: self.projections] * sqrt(dim)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    hashing: LshConfig = LshConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Find ``k`` approximate neighbours per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Every vector is
    indexed, and the score is the exact Euclidean distance. Ties are broken by lowest id, and a
    query never matches its own id. Rows with a null id, a null, empty or zero vector, or a null or
    non-finite component are dropped. Duplicate ids count once, and a query with fewer than ``k``
    candidates of the same dimension returns all of them.
    """
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    vectors, queries = (
        filter_finite_vectors(df).filter(is_nonzero) for df in (vectors, queries)
    )
    method = SearchMethod(
        partial(search_tile, hashing=hashing), np.float64("inf"), highest_first=False
    )
    return search_in_tiles(vectors, queries, k, method, tiling)


class SortedProjections:
    """A shard's index: per direction, sorted ``values`` and bitmaps of rows ``before`` each step."""

    def __init__(self, vectors: np.ndarray, hashing: LshConfig) -> None:
        self.directions = hashing.directions(vectors.shape[1])
        self.step = ceil(len(vectors) / WINDOW_STEPS)
        self.values = self.directions @ vectors.T
        self.before = np.zeros(
            (len(self.values), WINDOW_STEPS + 1, ceil(len(vectors) / 64)), "<u8"
        )
        next_step_offsets = (
            np.arange(len(vectors)) // self.step + 1
        ) * self.before.shape[2]
        for values, bitmaps in zip(self.values, self.before):
            rows = np.argsort(values)
            values[:] = values[rows]
            np.add.at(
                bitmaps.ravel(),
                next_step_offsets + (rows >> 6),
                1 << (rows & 63).astype(np.uint64),
            )
            np.bitwise_or.accumulate(bitmaps, out=bitmaps)

    def positions(self, targets: np.ndarray, side: str) -> np.ndarray:
        """Return the insertion points of ``targets`` (one row per query) in each sorted array."""
        indices = [
            values.searchsorted(column, side)
            for values, column in zip(self.values, targets.T)
        ]
        return np.stack(indices, axis=1)

    def collisions(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Count, per query and vector, the ``[lows, highs]`` windows that contain the vector."""
        starts = self.positions(lows, "left") // self.step
        stops = -(-self.positions(highs, "right") // self.step)
        windows = zip(self.before, starts.T, stops.T)
        bit_planes = _add_bits(
            bitmaps[stop] ^ bitmaps[start] for bitmaps, start, stop in windows
        )
        num_projections, num_vectors = self.values.shape
        counts = np.zeros((len(lows), num_vectors), np.min_scalar_type(num_projections))
        for plane in reversed(bit_planes):
            counts += counts
            counts += np.unpackbits(plane.view(np.uint8), 1, num_vectors, "little")
        return counts


def _add_bits(addends: Iterable[np.ndarray]) -> list[np.ndarray]:
    """Count the ``addends`` that have each bit set. Return bit planes, least significant first.

    Each plane buffers an addend until a second arrives, so one full adder step consumes both.
    """
    bit_planes, pending = [], {}

    def add(bits: np.ndarray, position: int) -> None:
        while position in pending:
            other = pending.pop(position)
            plane = bit_planes[position]
            partial_sum = bits ^ other
            bit_planes[position] = plane ^ partial_sum
            bits = bits & other | plane & partial_sum
            position = position + 1
        if position == len(bit_planes):
            bit_planes.append(bits)
        else:
            pending[position] = bits

    for addend in addends:
        add(addend, 0)
    while pending:
        add(np.zeros_like(bit_planes[0]), min(pending))
    return bit_planes


class Probe:
    """Search state for one query in one shard: its radius and verified neighbours."""

    def __init__(self, tile: Tile, query_row: int, radius: float) -> None:
        self.tile = tile
        self.query_row = query_row
        self.radius = radius
        self.unverified = tile.ids != tile.query_ids[query_row]
        self.rows = np.empty(0, np.int64)
        self.distances = np.empty(0)
        self.to_beat = tile.shared_scores[query_row]

    def widen(self, growth: float) -> None:
        min_radius = (
            self.to_beat / growth**GROWTHS_BELOW_BOUND
            if np.isfinite(self.to_beat)
            else 0
        )
        self.radius = min(max(self.radius * growth, min_radius), self.to_beat)

    def verify(self, collisions: np.ndarray, threshold: int, k: int) -> None:
        """Compute exact distances for vectors that reach the threshold, and update the top ``k``.

        Before the final radius, the unverified vectors with the most collisions are checked too.
        They bound the k-th distance early, so that the radius does not grow far beyond it.
        """
        is_candidate = collisions >= threshold
        if self.radius < self.to_beat:
            counts = (collisions * self.unverified).astype(np.int32)
            top_n = min(CANDIDATES_PER_NEIGHBOUR * k, len(counts))
            is_candidate[np.argpartition(counts, -top_n)[-top_n:]] = True
        candidates = np.flatnonzero(is_candidate & self.unverified)
        self.unverified[candidates] = False
        differences = self.tile.vectors.take(candidates, axis=0)
        differences -= self.tile.queries[self.query_row]
        squared_distances = np.einsum("ij,ij->i", differences, differences)
        rows = np.append(self.rows, candidates)
        distances = np.append(self.distances, np.sqrt(squared_distances))
        top_k = np.lexsort((rows, distances))[:k]
        top_k = top_k[distances[top_k] <= self.to_beat]
        self.rows, self.distances = rows[top_k], distances[top_k]
        if len(top_k) == k:
            self.to_beat = self.distances[-1]

    def is_open(self) -> bool:
        return self.radius < self.to_beat and self.unverified.any()


def search_tile(tile: Tile, k: int, hashing: LshConfig) -> Hits:
    index = SortedProjections(tile.vectors, hashing)
    query_rows = np.arange(len(tile.query_ids))
    hits = [
        (np.full(len(probe.rows), probe.query_row), probe.rows, probe.distances)
        for batch in np.array_split(
            query_rows, ceil(len(query_rows) / QUERIES_PER_PASS)
        )
        for probe in run_probes(tile, batch, index, k, hashing)
    ]
    return tuple(np.concatenate(column) for column in zip(*hits))


def run_probes(
    tile: Tile,
    query_rows: np.ndarray,
    index: SortedProjections,
    k: int,
    hashing: LshConfig,
) -> list[Probe]:
    queries = tile.queries[query_rows]
    shared_bounds = tile.shared_scores[query_rows]
    projected = queries @ index.directions.T
    margins = np.maximum(
        ROUNDING_MARGIN * np.linalg.norm(queries, axis=1), np.finfo(float).tiny
    )
    centres = index.positions(projected, "left")
    radii = np.where(
        np.isfinite(shared_bounds),
        shared_bounds,
        _estimate_initial_radii(index, projected, centres, k),
    )
    probes = [
        Probe(tile, *args) for args in zip(query_rows, np.maximum(radii, margins))
    ]
    threshold, active = hashing.threshold(), list(range(len(probes)))
    while active:
        half_widths = (
            hashing.half_width * np.array([probes[i].radius for i in active])
            + margins[active]
        )
        windows = (
            projected[active] - half_widths[:, None],
            projected[active] + half_widths[:, None],
        )
        for i, collisions in zip(active, index.collisions(*windows)):
            probes[i].verify(collisions, threshold, k)
        active = [i for i in active if probes[i].is_open()]
        for i in active:
            probes[i].widen(hashing.growth)
    return probes


def _estimate_initial_radii(
    index: SortedProjections, projected: np.ndarray, centres: np.ndarray, k: int
) -> np.ndarray:
    """Estimate the data's scale as the gap to the k-th value, taking the median over projections."""
    max_index = index.values.shape[1] - 1
    gaps = [
        np.abs(
            np.take_along_axis(index.values.T, positions.clip(0, max_index), axis=0)
            - projected
        )
        for positions in (centres - k, centres + k)
    ]
    return np.median(np.maximum(*gaps), axis=1)
