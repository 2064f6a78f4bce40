"""Check that streaming output stays consistent with late data, duplicates and batch replay after a crash."""

import hashlib
from datetime import datetime
from pathlib import Path

from chalkline.streaming import live
from tests.tables import collect_sorted, write_table


def run_with_simulated_crash(spark, tmp_path, job, table_name, batches):
    """Run the job with one file per micro-batch and return the warehouse path.

    Before the final batch, simulate a crash between writing a batch and committing it: delete the
    latest commit from the checkpoint so that the batch is replayed on restart.
    """
    input_dir = str(tmp_path / "arrivals")
    warehouse = str(tmp_path / "warehouse")
    for i, rows in enumerate(batches[:-1]):
        write_table(f"{input_dir}/{i}.parquet", table_name, rows)
    job(spark, input_dir, warehouse, files_per_batch=1).awaitTermination()

    last_batch_id = len(batches) - 2
    (commits_dir,) = Path(warehouse).glob("_checkpoints/*/commits")
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    write_table(f"{input_dir}/last.parquet", table_name, batches[-1])
    job(spark, input_dir, warehouse).awaitTermination()
    return warehouse


def play(play_id, home=None, away=0, game_id="g", **values):
    return {
        "game_id": game_id,
        "play_id": play_id,
        "total_home_score": home,
        "total_away_score": away,
        **values,
    }


def test_scoring_events_are_deduplicated(spark, tmp_path):
    touchdown = play(5, touchdown=1, posteam="OAK")
    no_team_safety = play(9, safety=1)
    batches = [
        [touchdown, play(6), no_team_safety],
        [touchdown, play(7, extra_point_result="good", posteam="OAK")],
    ]
    batches.append(
        [
            no_team_safety,
            touchdown | {"td_team": "ELM"},
            play(1, field_goal_result="made", posteam="ELM"),
        ]
    )
    warehouse = run_with_simulated_crash(
        spark, tmp_path, live.stream_scoring_events, "pbp", batches
    )

    assert collect_sorted(
        spark.read.parquet(f"{warehouse}/core/live_scoring_event").drop("batch_id")
    ) == [
        ("g", 1, "FG", "ELM", 3),
        ("g", 5, "TD", "ELM", 6),
        ("g", 5, "TD", "OAK", 6),
        ("g", 7, "XP", "OAK", 1),
        ("g", 9, "SAFETY", None, 2),
    ]


def test_late_plays_are_counted_without_overwriting_latest_score(spark, tmp_path):
    noon = datetime(2024, 9, 1, 12)
    batches = [
        [play(8, 7, time_of_day=noon), play(1, game_id="quiet")],
        [play(8, 7, away=3), play(9)],
        [play(2, 21, time_of_day=datetime(2009, 1, 1))],
    ]
    warehouse = run_with_simulated_crash(
        spark, tmp_path, live.stream_scoreboard, "pbp", batches
    )

    scoreboard_df = spark.read.parquet(f"{warehouse}/core/live_scoreboard").drop(
        "bucket"
    )
    assert collect_sorted(scoreboard_df) == [
        ("g", 4, noon, 8, 7, 3),
        ("quiet", 1, None, None, None, None),
    ]


def test_new_week_batch_does_not_rewrite_earlier_partitions(spark, tmp_path, warehouse):
    def ingest_week(week):
        rows = [play(1, 7, game_id=f"2024_{week:02}_T{i}_GUEST") for i in range(40)]
        write_table(f"{tmp_path}/arrivals/{week}.parquet", "pbp", rows)
        live.stream_scoreboard(
            spark, f"{tmp_path}/arrivals", warehouse
        ).awaitTermination()
        return set(Path(warehouse, "core").rglob("*.parquet"))

    assert ingest_week(week=1) < ingest_week(week=2)
    assert spark.read.parquet(f"{warehouse}/core/live_scoreboard").count() == 80


def test_batch_writes_about_one_file_per_week_regardless_of_task_count(
    spark, tmp_path, warehouse
):
    rows = [
        play(1, 7, game_id=f"2024_{week:02}_T{i}_GUEST")
        for week in range(1, 11)
        for i in range(40)
    ]
    write_table(f"{tmp_path}/arrivals/0.parquet", "pbp", rows)
    live.stream_scoreboard(spark, f"{tmp_path}/arrivals", warehouse).awaitTermination()

    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        len(list(Path(warehouse, "core").rglob("*.parquet"))) < 10 + shuffle_partitions
    )
    assert spark.read.parquet(f"{warehouse}/core/live_scoreboard").count() == 400


def test_run_health_counts_late_runs_in_all_overlapping_windows(spark, tmp_path):
    def make_run(day, outcome, hour=0):
        return {
            "component": "load",
            "started_at": datetime(2024, 3, day, hour),
            "outcome": outcome,
            "retry_count": 1,
        }

    batches = [
        [make_run(10, "ok", hour=2)],
        [make_run(10, None, hour=23)],
        [make_run(4, "fail")],
    ]
    warehouse = run_with_simulated_crash(
        spark, tmp_path, live.stream_run_health, "ingest_runs", batches
    )

    health_df = spark.read.parquet(f"{warehouse}/audit/run_health")
    windows = collect_sorted(
        health_df, "window_start", "runs", "ok_runs", "failed_runs", "retries"
    )
    assert (windows[0][0], windows[-1][0]) == (
        datetime(2024, 2, 27),
        datetime(2024, 3, 10),
    )
    assert [window[1:] for window in windows] == [(1, 0, 1, 1)] * 6 + [(3, 1, 1, 3)] + [
        (2, 1, 0, 2)
    ] * 6


def test_each_fetched_file_is_logged_once(spark, tmp_path):
    def make_file_record(path, content=b"same", **values):
        provenance = {
            "run_id": "r",
            "source": "feed",
            "dataset": "games",
            "url": "https://feeds.example/games",
        }
        return {
            "local_path": path,
            "content": content,
            "retrieved_at": datetime(2024, 1, 1),
            **provenance,
            **values,
        }

    batches = [
        [
            make_file_record("a"),
            make_file_record("b.tmp"),
            make_file_record("stray", url=None),
        ],
        [make_file_record("b")],
        [make_file_record("a"), make_file_record("c", b"")],
    ]
    warehouse = run_with_simulated_crash(
        spark, tmp_path, live.stream_source_file_log, "landed_files", batches
    )

    log_df = spark.read.parquet(f"{warehouse}/audit/live_source_file")
    shared_hash = hashlib.sha256(b"same").hexdigest()
    empty_hash = hashlib.sha256(b"").hexdigest()
    assert collect_sorted(log_df, "local_path", "size_bytes", "sha256") == [
        ("a", 4, shared_hash),
        ("b", 4, shared_hash),
        ("c", 0, empty_hash),
    ]
    assert log_df.select("file_id").dropna().distinct().count() == 3


def test_stream_stays_active_with_trigger_interval(spark, tmp_path, warehouse):
    write_table(f"{tmp_path}/arrivals/0.parquet", "pbp", [play(1, touchdown=1)])
    query = live.stream_scoring_events(
        spark, f"{tmp_path}/arrivals", warehouse, interval="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert spark.read.parquet(f"{warehouse}/core/live_scoring_event").count() == 1
