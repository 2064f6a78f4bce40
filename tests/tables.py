"""Test helpers for building small input tables and comparing results with reference SQL."""

import os
import random
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SAMPLE_DATA_DIR = Path(os.environ["TEST_DATA_DIR"])
SMALL_SAMPLE = str(SAMPLE_DATA_DIR / "sf0.001")
MEDIUM_SAMPLE = str(SAMPLE_DATA_DIR / "sf0.01")

TABLES = (
    "pbp pbp_reload games teams player_stats player_stats_reload players rosters team_week_stats"
    " ingest_runs ingest_table_stats landed_files documents preseason_events injury_reports"
).split()


def write_table(path, sample_table, rows, without=()):
    """Write ``rows`` to ``path`` as Parquet using the schema of ``sample_table``. Missing values are null."""
    schema = pq.read_schema(f"{SMALL_SAMPLE}/{sample_table}.parquet")
    schema = pa.schema(
        [field.with_nullable(True) for field in schema if field.name not in without]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def write_tables(data_dir, without=(), **rows_by_table):
    """Write every table to ``data_dir`` and return its path. Tables are empty unless rows are given."""
    for name in TABLES:
        write_table(
            f"{data_dir}/{name}.parquet", name, rows_by_table.pop(name, []), without
        )
    assert not rows_by_table, f"no such tables: {list(rows_by_table)}"
    return str(data_dir)


def write_files(base_dir, files):
    """Write the given text or bytes to each relative path under ``base_dir`` and return the directory."""
    for relative_path, content in files.items():
        path = Path(base_dir, relative_path)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(base_dir)


def listed(df, *columns):
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        listed(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _normalize_value(value):
    if isinstance(value, float):
        return repr(round(value, 9) + 0.0)
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the columns and rows DuckDB returns for ``sql`` over ``data_dir``, ignoring row order."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    relation = connection.sql(sql)
    assert df.columns == list(relation.columns)
    expected = Counter(map(_normalize_value, relation.fetchall()))
    actual = Counter(map(_normalize_value, df.collect()))
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == (
        [],
        [],
    ), f"(surplus, missing) in {data_dir}"


def write_messy_tables(data_dir, seed):
    """Write random tables sampled from small pools of edge-case values, with many nulls, blanks, ties and duplicates."""
    rng = random.Random(seed)
    teams = ["AAA", "AAA", "BERG", "GUEST", "GUEST", "aaa", "AAA ", "", " ", "\t", None]
    player_ids = ["p1", "p2", "p3", "p4", "P1", "var5", "", None]
    names = ["Ada Varga", "Ada Varga", "Émile Roy", "zed", "Zed", "", None]
    small_ints = [0, 0, 1, 2, 7, -3, None]
    flags = [0] * 6 + [1, None]
    strings = ["a", "b", "B", "", " ", None]
    # These timestamps span New York's daylight saving time gap, from 02:00 to 03:00.
    timestamps = [
        datetime(2024, 3, 10, 1) + timedelta(minutes=37 * step, microseconds=700 * step)
        for step in range(8)
    ]
    by_column = {
        **dict.fromkeys(
            [
                "home_team",
                "away_team",
                "posteam",
                "defteam",
                "td_team",
                "team",
                "recent_team",
            ],
            teams,
        ),
        "opponent_team": teams,
        **dict.fromkeys(
            ["player_id", "passer_player_id", "rusher_player_id", "receiver_player_id"],
            player_ids,
        ),
        **dict.fromkeys(
            ["player_name", "full_name", "display_name", "team_name"], names
        ),
        **dict.fromkeys(["touchdown", "first_down", "complete_pass"], [0, 1, None]),
        **dict.fromkeys(
            ["safety", "interception", "fumble_lost", "sack", "no_huddle"], flags
        ),
        **dict.fromkeys(["epa", "wpa"], [0.0, 0.0625, -0.0625, 0.5, -1.25, None]),
        "game_id": [f"2024_01_g{i}" for i in range(12)],
        "season": [2010, 2017, 2023, 2024, 2024, None],
        "season_type": ["REG", "REG", "reg", "POST", "UNK", "", None],
        "week": [1, 1, 2, 10, None],
        "status": ["final", "final", "Final", "scheduled", " ", None],
        "location": ["Home", "home", "Neutral", None],
        "stadium": ["Oak Park", "Dome", "", None],
        "position": ["QB", "qb", "RB", "WR", "TE", "K", "n/a", "", None],
        "play_type": ["pass", "pass", "run", "punt", "field_goal", "PASS", None],
        "play_desc": ["a|b", "a§b", "<NULL>", "two\nlines", "", None],
        "field_goal_result": ["made", "MADE", None, None, None, None],
        "extra_point_result": ["good", "failed", None],
        "two_point_conv_result": ["success", None, None],
        "qtr": [1, 2, 4, 5, None],
        "down": [1, 3, 4, None],
        "yardline_100": [5, 20, 21, None],
        "wp": [0.0, 0.25, 0.5, 0.75, 1.0, 1.5, None],
        "fantasy_points_ppr": [0.0, 0.1, 0.2, 0.3, 0.05, -0.05, 12.35, None],
        "component": ["load_a", "load_b"],
        "source": ["feed", "", None],
        "outcome": ["ok", "ok", "fail", "fail", "fail", "partial", "OK", None],
        "table_fqn": ["core.game", "core.pbp", "nodot", "a.b.c", ""],
        "row_count": [0, 5, 9],
        "retry_count": [0, 1, 3],
        # These secrets are dummy test values.
        "params_json": ['{"token":"abc","n":1}', '{"url":"x?api_key=abc"}', "{}"],
        "text": [
            "PWD = a\nb",
            "secret =\n\nnext\r\nlast",
            'Api-Key" :  "a\nb" c',
            "token=",
            "plain",
            None,
        ],
    }
    by_type = {
        pa.string(): strings,
        pa.date32(): [
            date(2024, 7, 31),
            date(2024, 8, 1),
            date(2024, 2, 29),
            date(2025, 3, 1),
            None,
        ],
        pa.timestamp("us"): timestamps,
    }

    def make_rows(table, count, **generators):
        schema = pq.read_schema(f"{SMALL_SAMPLE}/{table}.parquet")
        pools = {
            field.name: by_column.get(field.name) or by_type.get(field.type, small_ints)
            for field in schema
        }
        return [
            {
                name: generators[name](i) if name in generators else rng.choice(pool)
                for name, pool in pools.items()
            }
            for i in range(count)
        ]

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 10)

    def make_external_ids(_):
        sources = rng.choices(["wire", "scouts", "", None], k=rng.randrange(4))
        return [
            None,
            *(
                {"source": source, "external_id": rng.choice([*"123456", ""])}
                for source in sources
            ),
        ]

    def make_run_id(_):
        return f"r{rng.randrange(70)}"

    plays = make_rows("pbp", 500, play_id=lambda _: rng.randrange(150))
    weeks = make_rows("player_stats", 300)
    return write_tables(
        data_dir,
        pbp=add_duplicates(plays),
        pbp_reload=add_duplicates(
            plays[:250]
            + make_rows("pbp_reload", 60, play_id=lambda _: rng.randrange(150))
        ),
        games=add_duplicates(
            make_rows("games", 90, game_id=lambda _: f"2024_01_g{rng.randrange(2, 45)}")
        ),
        teams=make_rows("teams", 8),
        player_stats=add_duplicates(weeks),
        player_stats_reload=add_duplicates(weeks[:260] + make_rows("player_stats", 20)),
        players=make_rows(
            "players",
            9,
            player_id=lambda _: rng.choice(player_ids[1:-1]),
            external_ids=make_external_ids,
        ),
        rosters=add_duplicates(make_rows("rosters", 250)),
        team_week_stats=add_duplicates(make_rows("team_week_stats", 12)),
        ingest_runs=make_rows("ingest_runs", 60, run_id=lambda i: f"r{i}"),
        ingest_table_stats=make_rows(
            "ingest_table_stats", 80, stat_id=lambda i: f"s{i}", run_id=make_run_id
        ),
        landed_files=make_rows(
            "landed_files",
            80,
            local_path=lambda i: f"{rng.choice(['config/', 'a b/.c/', ''])}{i}{rng.choice(['', '.tmp'])}",
            run_id=make_run_id,
            content=lambda _: rng.choice([b"", b"password=made up", b"\xff\xfe"]),
        ),
        documents=make_rows("documents", 20, doc_id=lambda i: i),
    )


def play(play_id, season=2024, **overrides):
    return {
        "game_id": f"g{season}",
        "play_id": play_id,
        "season": season,
        "posteam": "OAK",
        **overrides,
    }


def week(player_id, week_number, season=2024, **overrides):
    return {
        "player_id": player_id,
        "season": season,
        "season_type": "REG",
        "week": week_number,
        **overrides,
    }


def corrupt_files(data_dir, pattern="*.parquet"):
    """Overwrite matching data files with invalid bytes so that any attempt to read them fails."""
    files = list(Path(data_dir).glob(pattern))
    assert files, f"nothing matches {pattern} in {data_dir}"
    for file in files:
        file.write_bytes(b"not Parquet at all")
