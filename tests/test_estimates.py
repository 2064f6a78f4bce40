"""Tests for approximate and model-based jobs, checked against exact results, error bounds and held-out accuracy."""

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from chalkline.reports import documents, models
from chalkline.reports.catalog import PROFILED_PLAY_COLUMNS, play_column_profile
from chalkline.reports.plays import epa_percentiles
from tests.tables import (
    MEDIUM_SAMPLE,
    SMALL_SAMPLE,
    listed,
    collect_sorted,
    write_messy_tables,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "messy"])
def tables(request, tmp_path_factory):
    return (
        MEDIUM_SAMPLE
        if request.param == "sample"
        else write_messy_tables(tmp_path_factory.mktemp("messy"), seed=2)
    )


def test_team_ratings_satisfy_rating_equations(spark, tables):
    games = pd.read_parquet(f"{tables}/games.parquet")
    games = games[games.status.str.lower() == "final"]
    result_columns = [
        "game_id",
        "season",
        "home_team",
        "away_team",
        "home_score",
        "away_score",
    ]
    games = games[result_columns].dropna().drop_duplicates()
    matchups = {}
    for _, season, home, away, home_score, away_score in games.itertuples(index=False):
        if home != away and home.strip() and away.strip():
            matchups.setdefault((season, home), []).append(
                (away, home_score - away_score)
            )
            matchups.setdefault((season, away), []).append(
                (home, away_score - home_score)
            )

    rows = models.team_ratings(spark, tables).collect()
    ratings = {(row.season, row.team_code): row.rating for row in rows}
    assert ratings.keys() == matchups.keys()
    for row in rows:
        opponents, margins = zip(*matchups[row.season, row.team_code], strict=True)
        assert (row.games, row.margin_total) == (len(margins), sum(margins))
        opponent_strength = sum(
            ratings[row.season, opponent] - 100 for opponent in opponents
        )
        assert row.rating == pytest.approx(
            100 + (sum(margins) + opponent_strength) / (len(margins) + 4), abs=1e-5
        )


def test_team_ratings_avoid_broadcast_joins(spark, tmp_path, settings):
    settings({"spark.sql.maxBroadcastTableSize": "1"})
    game = {
        "game_id": "g",
        "season": 2024,
        "status": "final",
        "home_team": "OAK",
        "away_team": "ELM",
    }
    ratings_df = models.team_ratings(
        spark, write_tables(tmp_path, games=[game | {"home_score": 6, "away_score": 0}])
    )
    assert collect_sorted(ratings_df, "team_code", "rating") == [
        ("ELM", pytest.approx(99)),
        ("OAK", pytest.approx(101)),
    ]


def test_percentiles_are_observed_values_within_rank_tolerance(spark, tables):
    plays = pd.read_parquet(f"{tables}/pbp.parquet")
    plays = plays[
        plays.play_type.isin(["pass", "run"])
        & (plays.posteam.fillna("") != "")
        & np.isfinite(plays.epa)
    ]
    groups = {
        key: sorted(values)
        for key, values in plays.groupby(["posteam", "play_type"]).epa
    }

    rows = epa_percentiles(spark, tables).collect()
    assert {(row.team_code, row.play_type): row.plays for row in rows} == {
        key: len(epa) for key, epa in groups.items()
    }
    for row in rows:
        for quantile, value in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            min_rank = math.floor((quantile - 0.01) * row.plays)
            max_rank = math.ceil((quantile + 0.01) * row.plays) + 1
            assert (
                value
                in groups[row.team_code, row.play_type][max(min_rank - 1, 0) : max_rank]
            )


def test_percentiles_ignore_non_finite_values(spark, tmp_path):
    values = [0.5, math.nan, math.inf, -math.inf, None]
    plays = [
        {"game_id": "g", "play_id": 1, "posteam": "OAK", "play_type": "run", "epa": epa}
        for epa in values
    ]
    assert listed(epa_percentiles(spark, write_tables(tmp_path, pbp=plays))) == [
        ("OAK", "run", 1, 0.5, 0.5, 0.5)
    ]


def test_column_profile_has_exact_counts_and_distinct_estimates_within_tolerance(
    spark, tables
):
    plays = pd.read_parquet(f"{tables}/pbp.parquet")
    rows = play_column_profile(spark, tables).collect()
    assert len(rows) == plays.season.nunique(dropna=False) * len(PROFILED_PLAY_COLUMNS)
    for row in rows:
        values = plays[
            plays.season.isna() if row.season is None else plays.season == row.season
        ][row.column_name]
        assert (row.row_count, row.null_count) == (len(values), values.isna().sum())
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.03)


def test_play_call_model_beats_pass_rate_baseline(spark):
    plays = pd.read_parquet(f"{MEDIUM_SAMPLE}/pbp.parquet")
    history = plays[
        (plays.season < 2024)
        & plays.play_type.isin(["pass", "run"])
        & plays.down.notna()
    ]
    predictions = models.play_call_model(spark, MEDIUM_SAMPLE).toPandas()

    def log_loss(probability):
        return -np.log(
            np.where(predictions.is_pass, probability, 1 - probability)
        ).mean()

    assert log_loss(predictions.pass_probability) < 0.9 * log_loss(
        (history.play_type == "pass").mean()
    )


def test_play_call_model_does_not_leak_holdout_labels_or_outcomes(spark, tmp_path):
    plays = pq.read_table(f"{SMALL_SAMPLE}/pbp.parquet").to_pylist()
    for play in plays:
        if play["season"] == 2024:
            play["play_type"] = {"pass": "run", "run": "pass"}.get(
                play["play_type"], play["play_type"]
            )
            play["yards_gained"] = play["yards_gained"] and -play["yards_gained"]
    before, after = (
        [
            probability
            for _, _, probability in collect_sorted(
                models.play_call_model(spark, data_dir).drop("is_pass")
            )
        ]
        for data_dir in (SMALL_SAMPLE, write_tables(tmp_path, pbp=plays))
    )
    assert before and after == pytest.approx(before)


@pytest.mark.parametrize(
    "seasons, expected",
    [([2024], 0.5), ([2023, 2024], 0.999)],
    ids=["no history", "all passes"],
)
def test_play_calls_with_null_inputs_and_little_history(
    spark, tmp_path, seasons, expected
):
    plays = [
        {
            "game_id": "g",
            "play_id": year,
            "season": year,
            "play_type": "pass",
            "down": 1,
        }
        for year in seasons
    ]
    assert listed(models.play_call_model(spark, write_tables(tmp_path, pbp=plays))) == [
        ("g", 2024, True, expected)
    ]


def test_fantasy_projection_beats_mean_baseline(spark):
    weeks = pd.read_parquet(f"{MEDIUM_SAMPLE}/player_stats.parquet")
    mean_points = weeks[
        (weeks.season < 2024) & (weeks.season_type == "REG")
    ].fantasy_points_ppr.mean()
    projections = models.fantasy_projection(spark, MEDIUM_SAMPLE).toPandas()

    def rmse(estimate):
        return math.sqrt(((projections.actual_points - estimate) ** 2).mean())

    assert rmse(projections.projected_points) < 0.9 * rmse(mean_points)


def test_fantasy_projection_does_not_leak_current_or_future_weeks(spark, tmp_path):
    weeks = pq.read_table(f"{SMALL_SAMPLE}/player_stats.parquet").to_pylist()
    for week in weeks:
        if (
            week["season"] == 2024
            and week["week"] >= 6
            and week["fantasy_points_ppr"] is not None
        ):
            week["fantasy_points_ppr"] += 50
    before, after = (
        {
            (row.player_id, row.week): row.projected_points
            for row in models.fantasy_projection(spark, data_dir).collect()
        }
        for data_dir in (SMALL_SAMPLE, write_tables(tmp_path, player_stats=weeks))
    )
    changed_weeks = {
        week
        for (player, week), points in before.items()
        if after[player, week] != pytest.approx(points)
    }
    assert min(changed_weeks) > 6


@pytest.mark.parametrize(
    "seasons, expected",
    [([2024], 0.0), ([2023, 2024], 7.5)],
    ids=["no history", "one week"],
)
def test_fantasy_projection_with_little_history(spark, tmp_path, seasons, expected):
    base_row = {"player_id": "a", "season_type": "REG", "week": 1}
    rows = [base_row | {"fantasy_points_ppr": points} for points in (7.5, 1, math.nan)]
    weeks = [row | {"season": season} for season in seasons for row in rows]
    projections_df = models.fantasy_projection(
        spark, write_tables(tmp_path, player_stats=weeks)
    )
    assert listed(projections_df) == [("a", 1, 7.5, expected)]


@pytest.fixture(scope="module")
def index_dir(spark, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("index"))
    documents.build_search_index(spark, MEDIUM_SAMPLE, output_dir)
    return output_dir


def test_search_ranking_matches_reference_bm25(spark, index_dir):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    indexed_docs = spark.read.parquet(f"{index_dir}/documents").collect()
    corpus = {row.doc_id: Counter(tokenize(row.document)) for row in indexed_docs}
    doc_freqs = Counter(term for counts in corpus.values() for term in counts)
    mean_length = sum(counts.total() for counts in corpus.values()) / len(corpus)

    def bm25_score(question, counts):
        length_norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        return sum(
            math.log((len(corpus) + 1) / (doc_freqs[term] + 0.5))
            * 2.2
            * counts[term]
            / (counts[term] + length_norm)
            for term in set(tokenize(question))
        )

    expected = []
    for question_no, question in enumerate(documents.SAVED_QUESTIONS, start=1):
        top_k = sorted(
            (-round(bm25_score(question, counts), 6), doc_id)
            for doc_id, counts in corpus.items()
        )[:5]
        expected += [
            (question_no, rank, doc_id, pytest.approx(-neg_score))
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
        ]
    hits_df = documents.search_documents(
        spark, index_dir, [*documents.SAVED_QUESTIONS, "zzzunknown", "?"]
    )
    assert collect_sorted(hits_df, "question_no", "rank", "doc_id", "score") == expected


def test_terms_indexed_per_task_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(documents, "TERMS_PER_TASK", 400, raising=False)
    weeks = [{"player_id": f"p{i}", "season": 2024, "week": 1} for i in range(400)]
    documents.build_search_index(
        spark, write_tables(tmp_path, player_stats=weeks), f"{tmp_path}/index"
    )

    term_counts = [
        pd.read_parquet(file).occurrences.sum()
        for file in (tmp_path / "index/postings").glob("*.parquet")
    ]
    assert (
        sum(term_counts) == pd.read_parquet(tmp_path / "index/documents").length.sum()
    )
    assert max(term_counts) < 2 * 400


def test_player_season_questions_retrieve_matching_document(spark, index_dir):
    seasons = (
        documents.player_season_documents(spark, MEDIUM_SAMPLE)
        .orderBy("player_id", "season")
        .collect()[::50]
    )
    questions = [
        f"How many yards did {season.player_name} gain in {season.season}?"
        for season in seasons
    ]
    hits = set(
        listed(
            documents.search_documents(spark, index_dir, questions, limit=3),
            "question_no",
            "doc_id",
        )
    )
    expected = {
        (i, f"player:{season.player_id}:{season.season}")
        for i, season in enumerate(seasons, 1)
    }
    assert len(expected & hits) >= 0.95 * len(expected)


def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    jobs = [
        models.team_ratings,
        models.play_call_model,
        models.fantasy_projection,
        documents.document_retrieval,
    ]
    assert all(
        job(spark, data_dir).isEmpty()
        for job in [*jobs, epa_percentiles, play_column_profile]
    )
