"""The co-mention graph: nodes are entities, and edge weights count the tweets that mention both.

A typical (*narrow*) tweet mentions a few entities and adds a bounded number of pairs. A *wide*
tweet could add billions. Wide tweets are counted exactly, using methods that avoid enumerating all
of their pairs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.operators.joins import skew_aware_join
from terracetalk.sources.tables import Source, Tables, open_tables
from terracetalk.storage.scratch import materialize, store

WIDE_TWEET_THRESHOLD = 128
PAIR_COLUMNS = ["entity_a", "entity_b"]
EDGE_COLUMNS = ["entity_id", "partner", "weight"]


def to_directed_edges(pairs: DataFrame) -> DataFrame:
    """Expand each pair into two rows with :data:`EDGE_COLUMNS`, one for each direction."""
    directions = (
        F.struct(F.col(a).alias("from"), F.col(b).alias("to"))
        for a, b in (PAIR_COLUMNS, PAIR_COLUMNS[::-1])
    )
    return pairs.select(F.inline(F.array(*directions)), "shared_tweets").toDF(
        *EDGE_COLUMNS
    )


@dataclass(frozen=True)
class WideClasses:
    """Equivalence classes of entities with the same wide tweets, and so the same partners in them.

    ``members`` maps each ``entity_id`` to its ``class``, identified by the lowest member id.
    ``meeting`` pairs each ``class`` with itself and every ``other`` class that shares a wide tweet
    with it, along with that class's size (``other_size``).
    """

    members: DataFrame
    meeting: DataFrame

    def further(self, edges: DataFrame) -> DataFrame:
        """Return the ``edges`` not covered by a wide tweet, with their endpoint classes, if any."""
        return (
            edges.join(self.members, "entity_id", "left")
            .join(self.members.toDF("partner", "other"), "partner", "left")
            .join(self.meeting, ["class", "other"], "left_anti")
        )


class CoMentionGraph:
    """Known entities and the tweets that they appear in. Repeated links are deduplicated."""

    def __init__(self, tables: Tables, wide_tweet: int = WIDE_TWEET_THRESHOLD) -> None:
        self._tile = wide_tweet
        links = tables.about(tables.entities).links.filter(
            F.col("tweet_id").isNotNull()
        )
        self.appearances = materialize(links.select("tweet_id", "entity_id").distinct())
        widths = self.appearances.groupBy("tweet_id").agg(F.count("*").alias("width"))
        wide_tweets = materialize(widths.filter(F.col("width") > wide_tweet))

        self.narrow = self.appearances
        self.wide: DataFrame | None = None
        if not wide_tweets.isEmpty():
            self.narrow = self.appearances.join(wide_tweets, "tweet_id", "left_anti")
            self.wide = materialize(self.appearances.join(wide_tweets, "tweet_id"))

    def narrow_pairs(self) -> DataFrame:
        """Count ``shared_tweets`` per pair (``entity_a`` < ``entity_b``), excluding wide tweets."""
        left, right = (
            self.narrow.withColumnRenamed("entity_id", entity_col)
            for entity_col in PAIR_COLUMNS
        )
        return _count_pairs(left.join(right, "tweet_id"))

    def repeated_pairs(self) -> DataFrame:
        """Return the pairs that share at least two tweets.

        Excluding each entity's widest tweet removes at most one shared tweet from any pair, so
        every qualifying pair is still a candidate. The excluded tweet is then looked up only for
        the candidate pairs.
        """
        pairs = self.narrow_pairs()
        if self.wide is not None:
            widest = self.wide.groupBy("entity_id").agg(
                F.max_by("tweet_id", F.struct("width", "tweet_id")).alias("tweet_id")
            )
            remaining_wide = self.wide.join(
                widest, ["entity_id", "tweet_id"], "left_anti"
            )
            pairs = materialize(
                _merge_pair_counts(pairs, self._tiled_pairs(remaining_wide))
            )
            excluded_edges = skew_aware_join(
                to_directed_edges(pairs), widest, "entity_id"
            ).join(
                self.wide.withColumnRenamed("entity_id", "partner"),
                ["partner", "tweet_id"],
            )
            endpoints = F.least("entity_id", "partner"), F.greatest(
                "entity_id", "partner"
            )
            pairs = _merge_pair_counts(
                pairs, excluded_edges.select(*endpoints, F.lit(1)).distinct()
            )
        return pairs.filter(F.col("shared_tweets") >= 2)

    def with_tweet_counts(self, pairs: DataFrame) -> DataFrame:
        """Add the tweet count of each entity in a pair as ``tweets_a`` and ``tweets_b``."""
        counts = self.appearances.groupBy("entity_id").count()
        pairs_with_counts = skew_aware_join(
            pairs, counts.toDF("entity_a", "tweets_a"), "entity_a"
        )
        pairs_with_counts = skew_aware_join(
            pairs_with_counts, counts.toDF("entity_b", "tweets_b"), "entity_b"
        )
        return pairs_with_counts.select(*pairs.columns, "tweets_a", "tweets_b")

    def partner_counts(self, narrow_edges: DataFrame) -> DataFrame:
        """Count each entity's distinct ``partners``.

        ``narrow_edges`` is the result of applying :func:`to_directed_edges` to
        :meth:`narrow_pairs`.
        """
        if self.wide is None:
            return narrow_edges.groupBy("entity_id").agg(F.count("*").alias("partners"))
        classes = self.wide_classes()
        neighbourhood_sizes = classes.meeting.groupBy("class").agg(
            F.sum("other_size").alias("reach")
        )
        return (
            skew_aware_join(classes.members, neighbourhood_sizes, "class")
            .select("entity_id", (F.col("reach") - 1).alias("partners"))
            .union(classes.further(narrow_edges).select("entity_id", F.lit(1)))
            .groupBy("entity_id")
            .agg(F.sum("partners").alias("partners"))
        )

    def wide_classes(self) -> WideClasses:
        """Group entities by their set of wide tweets. Requires at least one wide tweet."""
        hashes = (F.bit_xor(F.xxhash64("tweet_id", F.lit(seed))) for seed in range(2))
        fingerprints = self.wide.groupBy("entity_id").agg(
            F.struct(*hashes).alias("print")
        )
        classes = fingerprints.groupBy("print").agg(
            F.min("entity_id").alias("class"), F.count("*").alias("size")
        )
        members = store(skew_aware_join(fingerprints, classes, "print").drop("print"))
        representatives = members.filter(F.col("entity_id") == F.col("class"))
        overlaps = self._tiled_pairs(
            self.wide.join(representatives, "entity_id", "left_semi")
        )
        class_edges = (
            to_directed_edges(overlaps)
            .drop("weight")
            .union(representatives.select("class", "entity_id"))
        )
        sizes = representatives.select("class", "size").toDF("other", "other_size")
        class_edges = store(class_edges.toDF("class", "other").join(sizes, "other"))
        return WideClasses(members.select("entity_id", "class"), class_edges)

    def _tiled_pairs(self, wide_appearances: DataFrame) -> DataFrame:
        """Count pairs in wide tweets, using bounded tiles to spread the self-join across tasks."""
        num_buckets = F.ceil(F.col("width") / self._tile)
        bucket = F.pmod(F.xxhash64("entity_id"), num_buckets)
        all_buckets = F.sequence(F.lit(0), num_buckets - 1)

        def build_join_side(
            entity_col: str, tile_row: Column, tile_column: Column
        ) -> DataFrame:
            tiles = wide_appearances.select(
                "tweet_id", "entity_id", tile_row, tile_column
            )
            return tiles.toDF("tweet_id", entity_col, "row", "column").hint("merge")

        left = build_join_side(PAIR_COLUMNS[0], bucket, F.explode(all_buckets))
        right = build_join_side(PAIR_COLUMNS[1], F.explode(all_buckets), bucket)
        return _count_pairs(left.join(right, ["tweet_id", "row", "column"]))


def _count_pairs(co_mentions: DataFrame) -> DataFrame:
    ordered_pairs = co_mentions.filter(F.col("entity_a") < F.col("entity_b"))
    return ordered_pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("shared_tweets"))


def _merge_pair_counts(pairs: DataFrame, other_pairs: DataFrame) -> DataFrame:
    return (
        pairs.union(other_pairs)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("shared_tweets").alias("shared_tweets"))
    )


def tweet_union_count() -> Column:
    """Return the number of tweets that mention at least one entity in a pair."""
    return F.col("tweets_a") + F.col("tweets_b") - F.col("shared_tweets")


def co_mention_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the entity pairs that share at least two tweets, with their Jaccard similarity."""
    graph = CoMentionGraph(open_tables(spark, source))
    pairs = graph.with_tweet_counts(graph.repeated_pairs())
    return pairs.withColumn("jaccard", F.col("shared_tweets") / tweet_union_count())
