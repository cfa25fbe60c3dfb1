"""Test the SQL sent over JDBC. No connection is made: DuckDB evaluates it on sample rows."""

import re
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from terracetalk import Database, SourceError, Tables, open_tables
from terracetalk.definitions import load_sql_definition
from terracetalk.jobs.mirror import source_mirror_sync
from terracetalk.plans.metrics import league_metrics
from terracetalk.schemas import (
    ARRIVAL_TIME_COLUMNS,
    FACT_TABLES,
    LINKS,
    SENTIMENTS,
    TWEETS,
)
from tests.samples import CUMULATIVE_WINDOW, SYNC_WATERMARKS, TRAILING_WINDOW
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
    run_sql,
)


class FakeSession:
    """Fake SparkSession that records the queries, predicates and options of JDBC reads."""

    def __init__(self, spark, source, **overrides):
        self.spark = spark
        self.source = source
        self.replaced = overrides
        self.queries = []
        self.ranges = {}
        self.sizes = {}
        self.settings = {}

    def run(self, statement):
        return run_sql(self.source, statement, **self.replaced)

    @property
    def read(self):
        return FakeReader(self)


class FakeReader:
    def __init__(self, session):
        self.session = session

    def format(self, _):
        return self

    def options(self, **settings):
        self.settings = self.session.settings = settings
        return self

    def load(self):
        if query := self.settings.get("query"):
            self.session.queries.append(query)
        rows = self.session.run(query or f"FROM {self.settings['dbtable']} LIMIT 1")
        return self.session.spark.createDataFrame(rows)

    def jdbc(self, _, table, predicates):
        partitions = [
            self.session.run(f"FROM {table} WHERE {predicate}")
            for predicate in predicates
        ]
        self.session.ranges[table], self.session.sizes[table] = predicates, list(
            map(len, partitions)
        )
        return self.session.spark.createDataFrame(pa.concat_tables(partitions))


def test_jdbc_read_partitions_by_id_range_and_casts_to_schema(spark, golden_source):
    raw_tweets = pa.table(
        {"id": [900, 5, 70], "like_count": ["7", "8", None], "other": [1, 2, 3]}
    )
    session = FakeSession(spark, golden_source, vw_tweets=raw_tweets)
    # The URL and password are dummy values; no connection is made.
    database = Database(
        "jdbc:postgresql://db.invalid/talk", {"password": "not-real"}, partitions=3
    )
    tweets_df = database.read(session, TWEETS)

    assert tweets_df.dtypes == [("id", "bigint"), ("like_count", "bigint")]
    assert session.ranges[TWEETS] == [
        "id <= 900 AND (id < 70 OR id IS NULL)",
        "id <= 900 AND id >= 70 AND id < 900",
        "id <= 900 AND id >= 900",
    ]
    assert session.settings["password"] == "not-real"
    assert "not-real" not in repr(database)


def test_partitions_share_one_watermark_and_split_window_evenly(spark, small_source):
    session = FakeSession(spark, small_source)
    tables = open_tables(session, Database("jdbc:none", partitions=4)).during(
        CUMULATIVE_WINDOW
    )
    extract = run_sql(
        small_source, "SELECT relation, row_count FROM {{source_window_extract}}"
    )
    expected_counts = dict(collect_rows(extract))
    for table in FACT_TABLES:
        tables.read(table)
        assert sum(session.sizes[table]) == expected_counts[table]
        assert session.sizes[table] == pytest.approx(
            [expected_counts[table] / 4] * 4, rel=0.25
        )
    assert session.sizes[TWEETS] == pytest.approx(
        [expected_counts[TWEETS] / 4] * 4, abs=5
    )

    watermarks = set()
    for depth, table in enumerate(FACT_TABLES, 1):
        for predicate in session.ranges[table]:
            cutoffs = dict(
                re.findall(r"(\w+_at) < TIMESTAMP WITH TIME ZONE '(.*?)'", predicate)
            )
            assert cutoffs.keys() == {
                ARRIVAL_TIME_COLUMNS[name] for name in FACT_TABLES[:depth]
            }
            watermarks.update(cutoffs.values())
    assert len(watermarks) == 1
    assert all(
        "tweet_id >= " in predicate for predicate in session.ranges[SENTIMENTS][1:]
    )
    clock_query, count_query, sample_query = session.queries
    assert not re.search(
        f"ORDER BY|OVER|GROUP BY|{LINKS}", clock_query + count_query + sample_query
    )


def test_small_sample_balances_partitions_for_skewed_ids(spark, golden_source):
    skewed_ids = pa.table({"id": [n**3 for n in range(200_000)]})
    session = FakeSession(spark, golden_source, vw_tweets=skewed_ids)
    Database("jdbc:none", partitions=4).read(session, TWEETS)
    assert session.sizes[TWEETS] == pytest.approx([50_000] * 4, rel=0.25)
    assert sum(session.sizes[TWEETS]) == 200_000
    assert len(session.run(session.queries[-1])) < 2000


@pytest.mark.parametrize("stamped", [True, False], ids=["by stamp", "by greatest id"])
def test_rows_arriving_mid_run_are_deferred_to_next_run(spark, golden_source, stamped):
    sentiments = pq.read_table(f"{golden_source}/{SENTIMENTS}.parquet")
    sentiments = sentiments if stamped else sentiments.drop_columns("scored_at")
    session = FakeSession(spark, golden_source, twitter_sentiments=sentiments)
    database = Database("jdbc:none", partitions=2, settle=timedelta(0))
    snapshot = open_tables(session, database)
    snapshot.read(TWEETS)

    late_row = {"id": 99, "tweet_about_entity_id": 100, "scored_at": datetime.now(UTC)}
    session.replaced[SENTIMENTS] = pa.Table.from_pylist(
        [*sentiments.to_pylist(), late_row], sentiments.schema
    )
    assert snapshot.sentiments.count() == 10
    assert snapshot.during(TRAILING_WINDOW).sentiments.count() == 9
    assert open_tables(session, database).sentiments.count() == 11


def test_future_watermark_is_capped_on_read_and_rejected_by_sync(
    spark, golden_source, tmp_path
):
    session = FakeSession(spark, golden_source)
    next_week = datetime.now(UTC) + timedelta(weeks=1)
    tables = Tables(session, Database("jdbc:none"))
    assert tables.as_known_at(next_week).tweets.count() == 4
    assert str(next_week.date()) not in session.ranges[TWEETS][0]
    with pytest.raises(SourceError, match="may still arrive"):
        source_mirror_sync(spark, tables, [next_week], str(tmp_path))


def test_jdbc_metrics_and_mirror_sync_match_sql_definitions(spark, awkward_source):
    session = FakeSession(spark, awkward_source)
    tables = Tables(session, Database("jdbc:none", partitions=2))
    metrics_df = league_metrics(spark, tables, CUMULATIVE_WINDOW)
    assert_matches_definition(metrics_df, awkward_source, "league_metrics")

    expected = run_sql(awkward_source, load_sql_definition("source_mirror_sync"))
    assert_same_rows(source_mirror_sync(spark, tables, SYNC_WATERMARKS), expected)
    last_sync = [
        row for row in expected.to_pylist() if row["mark_utc"] == SYNC_WATERMARKS[-1]
    ]
    for table in FACT_TABLES:
        added_rows = sum(
            row["added_rows"] for row in last_sync if row["relation"] == table
        )
        assert (
            sum(session.sizes[table]) == added_rows
        ), "only the new rows leave the database"
