"""Detection of negative streaks: long runs of consecutive negative labels for an entity.

Labels are *settled* once they are older than the allowed lateness. The only state a batch needs is
the unsettled labels, plus one aggregated row per entity for the settled negatives since its last
non-negative label. An entity is recomputed from the full label log only when one of its labels
exceeds the allowed lateness. Runs are found by numbering rows across sorted range partitions, which
spreads a popular entity's labels over many tasks.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terracetalk.functions.calendar import week_of
from terracetalk.functions.labels import NEGATIVE
from terracetalk.operators.joins import (
    skew_aware_join,
    build_key_range_filter,
    range_pruned_semi_join,
)
from terracetalk.operators.mentions import get_entity_links
from terracetalk.operators.ordering import with_position
from terracetalk.schemas import SENTIMENTS
from terracetalk.sources.tables import Source, Tables
from terracetalk.storage.scratch import materialize
from terracetalk.storage.versioned import VersionedTable
from terracetalk.streaming.job import StreamJob
from terracetalk.streaming.replay import replay
from terracetalk.windows import from_micros

_OPEN = "open"
_SORT_KEYS = ("started_at", "first_sentiment_id")
_RUN_SCHEMA = """
    entity_id long, first_sentiment_id long, started_at timestamp, ended_at timestamp,
    streak_length long
"""


def _run_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge consecutive runs into one."""
    return [
        F.min_by("first_sentiment_id", F.struct(*_SORT_KEYS)).alias(
            "first_sentiment_id"
        ),
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("streak_length").alias("streak_length"),
    ]


class NegativeStreaks(StreamJob):
    """Incrementally maintains ``streaks``. The result is independent of arrival order."""

    streamed = (SENTIMENTS,)
    min_length = 5

    @cached_property
    def streaks(self) -> VersionedTable:
        partition = F.when(
            F.col("closed"), week_of("ended_at").cast("string")
        ).otherwise(_OPEN)
        return self.table("streaks", f"{_RUN_SCHEMA}, closed boolean", partition)

    @cached_property
    def pending(self) -> VersionedTable:
        return self.table("pending", f"{_RUN_SCHEMA}, negative boolean")

    @cached_property
    def log(self) -> VersionedTable:
        """Every label as a run of length one. Read only when a label exceeds ``max_delay``."""
        return self.table("log", self.pending.schema, week_of("ended_at"))

    def transform(self, streams: Tables) -> DataFrame:
        return streams.sentiments.drop("confidence")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_runs_df = self._as_runs(batch_df)
        self.log.append(new_runs_df, mark=batch_id)
        prior_runs_df, retained_df, stale_partitions = self._starting_point(new_runs_df)
        labels_df = materialize(prior_runs_df.unionByName(new_runs_df).distinct())
        is_settled = self._is_settled(labels_df)

        last_breaks_df = (
            labels_df.filter(is_settled & ~F.col("negative"))
            .groupBy("entity_id")
            .agg(F.max(F.struct(*_SORT_KEYS)).alias("last_break"))
        )

        def with_closed_flag(runs_df: DataFrame) -> DataFrame:
            is_closed = F.coalesce(
                F.struct(*_SORT_KEYS) <= F.col("last_break"), F.lit(False)
            )
            with_break_df = skew_aware_join(
                runs_df, last_breaks_df, "entity_id", "left"
            )
            return with_break_df.withColumn("closed", is_closed)

        streaks_df = _find_negative_runs(labels_df).filter(
            F.col("streak_length") >= self.min_length
        )
        pending_df = (
            with_closed_flag(labels_df)
            .filter(~F.col("closed"))
            .groupBy(
                "entity_id",
                "negative",
                F.when(~is_settled, F.col("first_sentiment_id")),
            )
            .agg(*_run_merge_aggregates())
        )
        streaks_df = (
            with_closed_flag(streaks_df).select(*retained_df.columns).union(retained_df)
        )
        # Commit the pending labels last so that a retried batch starts from the same state.
        self.streaks.append(
            streaks_df, replacing=[_OPEN, *stale_partitions], mark=batch_id
        )
        self.pending.replace(pending_df, self.pending.partitions, mark=batch_id)

    def result(self) -> DataFrame:
        return self.streaks.read().drop("closed")

    def _starting_point(
        self, new_runs_df: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        """Return the prior runs, the closed streaks to rewrite, and the partitions to overwrite.

        An entity with a label beyond ``max_delay`` has its stored streaks dropped and recomputed.
        """
        pending_df = self.pending.read()
        late_entities_df = (
            new_runs_df.filter(self._is_settled(pending_df))
            .select("entity_id")
            .distinct()
        )
        if late_entities_df.isEmpty():
            return pending_df, self.streaks.read([]), []
        late_entities_df = materialize(late_entities_df)
        closed_df = self.streaks.read().filter("closed")
        stale_partitions = self.streaks.partitions_of(
            range_pruned_semi_join(closed_df, late_entities_df, "entity_id")
        )
        pending_df, retained_df = (
            skew_aware_join(df, late_entities_df, "entity_id", "left_anti")
            for df in (pending_df, self.streaks.read(stale_partitions))
        )
        history_df = range_pruned_semi_join(
            self.log.read(), late_entities_df, "entity_id"
        )
        return pending_df.unionByName(history_df), retained_df, stale_partitions

    def _as_runs(self, sentiments_df: DataFrame) -> DataFrame:
        links_df = get_entity_links(self.at_rest).filter(
            build_key_range_filter(sentiments_df, "link_id")
        )
        return sentiments_df.join(links_df, "link_id").select(
            "entity_id",
            F.col("sentiment_id").alias("first_sentiment_id"),
            F.col("scored_at").alias("started_at"),
            F.col("scored_at").alias("ended_at"),
            F.lit(1).alias("streak_length"),
            F.col("sentiment").eqNullSafe(NEGATIVE).alias("negative"),
        )

    def _is_settled(self, labels_df: DataFrame) -> Column:
        """Return a predicate for runs that end more than ``max_delay`` before the latest label."""
        (latest_micros,) = labels_df.agg(F.max(F.unix_micros("ended_at"))).first()
        if latest_micros is None:
            return F.lit(False)
        return F.col("ended_at") < F.lit(from_micros(latest_micros) - self.max_delay)


def _find_negative_runs(labels_df: DataFrame) -> DataFrame:
    """Find maximal runs of negative labels by row-number difference (gaps and islands)."""
    numbered_df = with_position(labels_df, ["entity_id", *_SORT_KEYS], "among_all")
    negatives_df = with_position(
        numbered_df.filter("negative"), ["among_all"], "among_negatives"
    )
    run_id = F.col("among_all") - F.col("among_negatives")
    return negatives_df.groupBy("entity_id", run_id).agg(*_run_merge_aggregates())


def stream_negative_streaks(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return each entity's streaks of five or more negative labels, including open streaks."""
    return replay(NegativeStreaks, spark, source, output_dir)
