"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, concat, lit, when

from chalkline.operators import changes
from chalkline.plans import maintenance, quality, second_sources
from chalkline.reports import documents, games, operations, pages, players, plays, teams
from tests.tables import SMALL_SAMPLE, write_tables


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def nothing_is_small(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (plays.scoring_events, 0),
        (changes.row_fingerprint, 0),
        (plays.drive_summary, 2),
        (plays.player_game_advanced, 2),
        (players.player_careers, 1),
        (teams.team_leaders, 2),
    ],
)
def test_plan_has_one_scan_and_expected_shuffle_count(spark, capsys, job, shuffles):
    plan = get_query_plan(job(spark, SMALL_SAMPLE), capsys)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)


@pytest.mark.parametrize(
    "job",
    [
        plays.lead_changes,
        plays.scoreboard_changes,
        plays.scoring_sequence,
        plays.win_probability_curve,
        documents.game_documents,
    ],
)
def test_prefix_scan_jobs_read_plays_once(spark, capsys, settings, job):
    settings({"spark.sql.adaptive.enabled": "false"})
    assert get_query_plan(job(spark, SMALL_SAMPLE), capsys).count("pbp.parquet") == 1


@pytest.mark.parametrize("small, shuffles", [("-1", 4), ("2k", 3)])
def test_player_game_facts_limits_shuffles_of_stat_columns(
    spark, capsys, monkeypatch, settings, small, shuffles
):
    settings({"spark.sql.autoBroadcastJoinThreshold": small})
    dataframe_cls = type(spark.range(0))

    def explain_and_checkpoint(df, original_checkpoint=dataframe_cls.checkpoint):
        df.explain("formatted")
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    second_sources.player_game_facts(spark, SMALL_SAMPLE)
    plans = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*passing_yards.*)", plans)
    assert len(shuffle_inputs) == shuffles and "fixture" not in "".join(shuffle_inputs)
    assert "source_snapshot" not in plans


def test_detail_pages_limit_scans_and_push_down_filters(spark, capsys):
    scans = re.findall(
        "FileScan.*",
        get_query_plan(pages.team_detail(spark, SMALL_SAMPLE, "guest"), capsys),
    )
    assert len(scans) == 5 and all(
        re.search(r"PushedFilters.*EqualTo\(\w*team,GUEST\)", scan) for scan in scans
    )
    assert (
        get_query_plan(pages.player_detail(spark, SMALL_SAMPLE), capsys).count(
            "player_stats.parquet"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        games.game_search,
        games.game_spotlight,
        teams.team_totals,
        pages.team_detail,
        pages.player_detail,
        pages.game_detail,
        pages.filter_facets,
        quality.player_stat_crosscheck,
        documents.game_documents,
    ],
)
def test_jobs_use_equi_joins_without_forced_broadcast(spark, capsys, job):
    plan = get_query_plan(job(spark, SMALL_SAMPLE), capsys)
    assert not re.search("Broadcast|Cartesian|Python|rangepartitioning", plan)


@pytest.mark.parametrize(
    "job",
    [
        games.play_preview,
        games.team_recent_games,
        teams.roster_preview,
        players.season_leaders,
        operations.table_freshness,
    ],
)
def test_rank_limits_apply_before_shuffle(spark, capsys, job):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_query_plan(job(spark, SMALL_SAMPLE), capsys),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, capsys):
    assert "GreaterThanOrEqual(season,2011)" in get_query_plan(
        maintenance.season_slice(spark, SMALL_SAMPLE), capsys
    )
    assert "EqualTo(recent_team,GUEST)" in get_query_plan(
        players.player_search(spark, SMALL_SAMPLE), capsys
    )
    pruned_schema = "struct<game_id:string,posteam:string,epa:double>"
    assert pruned_schema in get_query_plan(
        games.game_team_epa(spark, SMALL_SAMPLE), capsys
    )

    plan = get_query_plan(pages.player_detail(spark, SMALL_SAMPLE, "P1"), capsys)
    player_scans = [
        scan for scan in re.findall("FileScan.*", plan) if "teams.parquet" not in scan
    ]
    assert player_scans and all(
        "EqualTo(player_id,P1)" in scan for scan in player_scans
    )


def get_shuffle_rows_by_task(spark, df):
    """Execute ``df`` and return per-task shuffle read counts for each stage that read at least 50,000 rows."""
    sc, job_group = spark.sparkContext, str(uuid4())
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    df.write.format("noop").mode("overwrite").save()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()

    tracker, counts_by_stage = sc.statusTracker(), []
    for stage_id in (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ):
        tasks = sc._jsc.sc().statusStore().taskList(stage_id, 0, 1000)
        task_metrics = [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]
        counts_by_stage.append(
            [metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics]
        )
    return [counts for counts in counts_by_stage if sum(counts) >= 50_000]


@pytest.mark.parametrize(
    "job", [games.game_results, games.game_box_score, games.game_team_epa]
)
def test_skewed_team_key_is_distributed_across_tasks_without_aqe(
    spark, tmp_path, settings, job
):
    skewed_team = {"team": "GUEST", "recent_team": "GUEST", "season": 2024, "week": 1}
    tables_dir = write_tables(tmp_path, teams=[skewed_team], player_stats=[skewed_team])
    team_col = concat(lit("T"), col("id") % 997)
    schedule_df = spark.range(60_000, numPartitions=8).select(
        col("id").cast("string").alias("game_id"),
        lit(2024).alias("season"),
        lit(1).alias("week"),
        *(
            when(col("id") % 3 == 0, "GUEST").otherwise(team_col).alias(name)
            for name in ("home_team", "posteam")
        ),
        team_col.alias("away_team"),
    )
    for name in ("games", "pbp"):
        schedule_df.write.mode("overwrite").parquet(f"{tables_dir}/{name}.parquet")
    settings(
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"}
    )

    # A plain join would send all 20,000 rows for the skewed key to one task.
    assert max(map(max, get_shuffle_rows_by_task(spark, job(spark, tables_dir)))) < 7000
