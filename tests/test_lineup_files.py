"""Test lineup file parsing against Python's csv module. The malformed files are synthetic."""

import csv
import io
import random

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from terracetalk.functions.text import MISSING_VALUE_TOKENS
from terracetalk.jobs.league import league_report
from terracetalk.leagues import LEAGUES
from terracetalk.plans.lineups import lineup_file_check, load_lineup_files
from terracetalk.sources import lineup_files
from terracetalk.sources.lineup_files import LineupFileError, scan_lineup_csv
from terracetalk.storage.versioned import VersionedTable
from terracetalk.streaming.intake import LineupUpdates, stream_lineup_updates
from terracetalk.streaming.replay import replay
from tests.samples import CUMULATIVE_WINDOW, jan_utc
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    read_source_rows,
    stopping_before_commit,
)


def reference_parse_lineup(league, content):
    """Return a file's status, record count and team/player pairs with no missing values."""
    if league not in LEAGUES:
        return "unknown_league", None, []
    text = (content or "").removeprefix("\N{BYTE ORDER MARK}")

    def parse_csv(csv_text):
        lines = io.StringIO(csv_text, newline="")
        return [
            row
            for row in csv.reader(lines, delimiter=LEAGUES[league].lineup_separator)
            if row
        ]

    if not parse_csv(text):
        return "empty", None, []
    header, *rows = parse_csv(text)
    names = [name.strip().lower().replace("\N{BYTE ORDER MARK}", "") for name in header]
    column_indices = [
        [index for index, name in enumerate(names) if name == f"{kind}_name"]
        or [index for index, name in enumerate(names) if name in (kind, f"{kind}name")]
        for kind in ("team", "player")
    ]
    if not all(column_indices):
        return "missing_column", None, []
    if any(len(matches) > 1 for matches in column_indices):
        return "ambiguous_column", None, []
    if parse_csv(f"{text}\nend")[-1] != ["end"] or any(
        len(row) > len(header) for row in rows
    ):
        return "malformed", None, []
    pairs = [
        [(row + [""] * len(header))[index] for (index,) in column_indices]
        for row in rows
    ]
    return (
        "ok",
        len(rows),
        [pair for pair in pairs if not set(pair) & set(MISSING_VALUE_TOKENS)],
    )


def reference_listings(source):
    return sorted(
        (
            file_id,
            row_no,
            league,
            team,
            player,
            team.strip().lower(),
            player.strip().lower(),
        )
        for file_id, league, content, _ in read_source_rows(source, "lineup_files")
        for row_no, (team, player) in enumerate(
            reference_parse_lineup(league, content)[2], 1
        )
    )


@pytest.fixture(scope="module")
def garbled_source(make_source):
    rng = random.Random(5)
    headers = [
        "team,player",
        '" Team_Name",x,PLAYERNAME',
        "team,team_name,player",
        "team,x",
        "",
    ]
    headers += ["\N{BYTE ORDER MARK}\nplayer_name,teamname,x", "team,teamname,player"]
    headers += ["te\ufeffam,\ufeffPlayer\ufeff", "team,\ufeff player"]
    headers += ['"team,player', 'team,"player']
    tokens = [
        "Ana",
        "b",
        " ",
        ",",
        ",",
        ",",
        ";",
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "NA",
        '"x,\ny"',
    ]
    files = [
        ("bundesliga", None),
        ("bundesliga", "\r\n\n"),
        ("Bundesliga", "team,player"),
    ]
    for _ in range(3000):
        league = rng.choice(list(LEAGUES.values()))
        text = "\n".join(
            [rng.choice(headers), "".join(rng.choices(tokens, k=rng.randrange(12)))]
        )
        files.append((league.name, text.replace(",", league.lineup_separator)))
    return make_source(
        lineup_files=[(n, *file, jan_utc("10 12:00")) for n, file in enumerate(files)]
    )


@pytest.mark.parametrize("fixture", ["garbled_source", "medium_source"])
def test_parsing_matches_python_csv(spark, request, fixture):
    source = request.getfixturevalue(fixture)
    expected = sorted(
        (file_id, league, *reference_parse_lineup(league, content)[:2])
        for file_id, league, content, _ in read_source_rows(source, "lineup_files")
    )
    assert sorted(collect_rows(lineup_file_check(spark, source))) == expected
    assert sorted(collect_rows(load_lineup_files(spark, source))) == reference_listings(
        source
    )


def test_parses_long_fields_and_bare_carriage_returns(spark, make_source):
    content = 'team,player\nA\rB,"' + 'x""\n' * 100_000 + '"'
    source = make_source(lineup_files=[(1, "bundesliga", content, jan_utc("10 12:00"))])
    (row,) = load_lineup_files(spark, source).collect()
    assert (row.team_name, row.player_name) == ("A\rB", 'x"\n' * 100_000)


def test_scan_uses_league_delimiter_and_rejects_unknown_league(spark, tmp_path):
    path = tmp_path / "squad.csv"
    path.write_text(
        "Player;shirt;TEAM\r\nAna, Jr.;9;Alpha FC\r\n", encoding="utf-8-sig"
    )
    lineup = scan_lineup_csv(spark, str(path), "champions_league")
    assert collect_rows(lineup.select("team_name", "player_key")) == [
        ("Alpha FC", "ana, jr.")
    ]
    with pytest.raises(LineupFileError, match="missing_column"):
        scan_lineup_csv(spark, str(path), "bundesliga")
    with pytest.raises(ValueError, match="unknown league"):
        scan_lineup_csv(spark, str(path), "sunday_league")


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_scan_splits_file_into_multiple_partitions(spark, tmp_path, small_blocks):
    rng = random.Random(6)
    fields = [
        "Ana",
        "NA",
        "",
        'a"b',
        '"a"b"',
        '"x,\r\n\ny"',
        '"\n"',
        '"""\n,"""',
        "\ufeffBo",
    ]
    records = [",".join(rng.choices(fields, k=rng.randrange(4))) for _ in range(400)]
    records[200] = 'long,"' + "line\n" * 200 + '"'
    terminated_records = (record + rng.choice(["\n", "\r\n"]) for record in records)
    content = "\ufeff\nteam,player,x\n" + "".join(terminated_records) + "last,one"
    path = tmp_path / "squad.csv"
    path.write_bytes(content.encode())

    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    lineup = scan_lineup_csv(spark, str(path), "bundesliga")
    expected = [
        (n, *pair)
        for n, pair in enumerate(reference_parse_lineup("bundesliga", content)[2], 1)
    ]
    assert (
        sorted(collect_rows(lineup.select("row_no", "team_name", "player_name")))
        == expected
    )
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) >= len(content) // 300 > 10


def test_scan_numbers_rows_across_chunks_with_bounded_job_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lineup_files, "RECORDS_PER_STRETCH", 3)
    content = (
        "team,player\n" + "a,b\nNA,c\nd,e\n" * 3 + "\n" * 7 + "f,\n" * 6 + "g,h\ni,j\n"
    )
    (tmp_path / "squad.csv").write_text(content)
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    lineup = scan_lineup_csv(spark, str(tmp_path / "squad.csv"), "bundesliga")
    expected = [
        (n, *pair)
        for n, pair in enumerate(reference_parse_lineup("bundesliga", content)[2], 1)
    ]
    assert (
        sorted(collect_rows(lineup.select("row_no", "team_name", "player_name")))
        == expected
    )
    assert len(set(tracker.getJobIdsForGroup()) - previous_job_ids) <= 14


@pytest.mark.parametrize(
    ("content", "status"),
    [
        ("", "empty"),
        ("team,teamname,player\na,b,c", "ambiguous_column"),
        ("team,player\na,b\nc,d,", "malformed"),
        ('team,player\na,"b\nc,d\n', "malformed"),
    ],
)
def test_scan_rejects_invalid_file(spark, tmp_path, content, status):
    (tmp_path / "squad.csv").write_text(content)
    with pytest.raises(LineupFileError, match=f"rejected: {status}"):
        scan_lineup_csv(spark, str(tmp_path / "squad.csv"), "bundesliga")


def test_league_report_concatenates_lineup_files(spark, medium_source, caplog):
    listings = enumerate(reference_listings(medium_source))
    lineups = pa.Table.from_pylist(
        [
            {
                "line_no": line_no,
                "league": league,
                "team_name": team,
                "player_name": player,
            }
            for line_no, (_, _, league, team, player, *_) in listings
        ]
    )
    query = """
        SELECT * EXCLUDE (report) FROM {{all_reports}} WHERE report = 'champions_league_cumulative'
    """
    expected = run_sql(medium_source, query, lineups=lineups)
    assert_same_rows(
        league_report(spark, medium_source, "champions_league", CUMULATIVE_WINDOW),
        expected,
    )
    assert "lineup files of champions_league were rejected" in caplog.text


def test_streamed_files_never_override_newer_ones(spark, medium_source, tmp_path):
    latest, file_ids = {}, {}
    for file_id, row_no, league, team, _, _, player in reference_listings(
        medium_source
    ):
        latest[league, player] = team, file_id, row_no
        file_ids.setdefault((league, player), set()).add(file_id)
    expected = sorted(
        (*key, *listing, len(file_ids[key])) for key, listing in latest.items()
    )

    def replay_in_batches():
        return replay(LineupUpdates, spark, medium_source, str(tmp_path), load_rows=70)

    with stopping_before_commit(4), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        replay_in_batches()
    assert sorted(collect_rows(replay_in_batches())) == expected
    assert sorted(collect_rows(stream_lineup_updates(spark, medium_source))) == expected

    rejected_df = VersionedTable(spark, str(tmp_path / "rejected")).read()
    invalid_df = lineup_file_check(spark, medium_source).filter("status <> 'ok'")
    assert_same_rows(
        rejected_df.select("file_id", "status"), invalid_df.select("file_id", "status")
    )
