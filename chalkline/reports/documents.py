"""Text documents about games and player seasons, and a keyword search over them.

Documents are rendered from templates using only table data. Rendering is deterministic, so they can be
rebuilt at any time and need no manual curation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    upper,
    when,
)

from chalkline.functions.expressions import YARD_METRICS, scoring_columns
from chalkline.reports.plays import deduplicate_plays
from chalkline.reports.teams import with_team_name
from chalkline.scratch import new_scratch_path
from chalkline.sources.datasets import PLAYER_WEEKS, PLAYS, TEAMS, read_dataset

KEY_PLAYS = 3

# Token pattern: a search term is a sequence of letters and digits.
TERM = r"[\p{L}\p{N}]+"

# Target number of tokens per indexing task, to bound memory usage.
TERMS_PER_TASK = 1_000_000

# Standard BM25 parameters: k1 controls term frequency saturation and b controls document length
# normalization.
BM25_K1 = 1.2
BM25_B = 0.75

SAVED_QUESTIONS = (
    "In which 2024 game was a passer sacked for a safety?",
    "Which QB played for the Herons in the 2023 season?",
    "Who made a field goal against GUEST in week 12?",
)


def game_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per game with play data, listing its teams, scoring plays and key plays.

    Key plays are those with the largest absolute win probability added (WPA).
    """
    plays = read_dataset(spark, data_dir, PLAYS)
    teams = read_dataset(spark, data_dir, TEAMS)

    enriched_plays = plays.withColumns(
        {
            "scoring_type": scoring_columns(plays.columns)["scoring_type"],
            "impact": when(F.abs("wpa") < float("inf"), F.abs("wpa")),
        }
    )
    header_cols = ["season", "week", "home_team", "away_team"]
    deduped_plays = deduplicate_plays(
        enriched_plays, [*header_cols, "description", "scoring_type", "impact"]
    )

    # Collect only the plays that appear in a document. Each task shuffles only its local top N key plays per game.
    impact_window = Window.partitionBy("game_id").orderBy(desc("impact"), "play_id")
    key_play = struct("place", "play_id", col("description").alias("line"))
    key_plays = (
        deduped_plays.dropna(subset=["impact"])
        .withColumn("place", row_number().over(impact_window))
        .filter(col("place") <= KEY_PLAYS)
        .select("game_id", key_play.alias("key_play"))
    )
    scoring_line = concat("scoring_type", lit(": "), "description").alias("line")
    scoring_play = when(
        col("scoring_type").isNotNull(), struct("play_id", scoring_line)
    )
    games = (
        deduped_plays.unionByName(key_plays, allowMissingColumns=True)
        .groupBy("game_id")
        .agg(
            *(F.min(name).alias(name) for name in header_cols),
            sort_array(collect_list(scoring_play)).alias("scoring_plays"),
            sort_array(collect_list("key_play")).alias("key_plays"),
        )
    )

    for side in ("home", "away"):
        games = with_team_name(games, teams, "game_id", f"{side}_team", f"{side}_name")

    # concat returns null if any input is null, so concat_ws omits lines with missing values.
    document = concat_ws(
        "\n",
        concat(lit("Game "), "game_id"),
        concat(lit("Away: "), "away_name"),
        concat(lit("Home: "), "home_name"),
        concat(lit("Season "), "season", lit(", week "), "week"),
        lit("Scoring plays:"),
        col("scoring_plays.line"),
        lit("Key plays:"),
        col("key_plays.line"),
    )
    return games.select(
        "game_id",
        "home_name",
        "away_name",
        col("scoring_plays.play_id").alias("scoring_play_ids"),
        col("key_plays.play_id").alias("key_play_ids"),
        document.alias("document"),
    )


def player_season_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one document per player and season: teams in chronological order, yardage totals and best fantasy week."""
    player_weeks = read_dataset(spark, data_dir, PLAYER_WEEKS)
    teams = read_dataset(spark, data_dir, TEAMS)

    has_weekly_points = col("fantasy_points_ppr").isNotNull() & col("week").isNotNull()
    week_order = when(
        has_weekly_points,
        struct("fantasy_points_ppr", (-col("week")).alias("earliness"), "week"),
    )
    stints = (
        player_weeks.dropna(subset=["player_id", "season"])
        .groupBy("player_id", "season", "team_code")
        .agg(
            F.min("player_name").alias("player_name"),
            F.max(upper("position")).alias("position"),
            F.min("week").alias("first_week"),
            F.max(week_order).alias("best"),
            count("*").alias("games"),
            *(F.sum(metric).alias(metric) for metric in YARD_METRICS),
        )
        .transform(with_team_name, teams, "player_id")
    )

    team_name = col("team_name").alias("name")
    stint_order = [col("first_week").isNull(), "first_week", "team_code"]
    stint = when(col("team_code") != "", struct(*stint_order, team_name))
    seasons = stints.groupBy("player_id", "season").agg(
        coalesce(F.min("player_name"), "player_id").alias("player_name"),
        sort_array(collect_list(stint))["name"].alias("team_names"),
        F.sum("games").alias("games"),
        *(coalesce(F.sum(metric), lit(0)).alias(metric) for metric in YARD_METRICS),
        F.max("best")["week"].alias("best_week"),
        F.max("position").alias("position"),
    )
    document = concat_ws(
        "\n",
        concat("player_name", lit(" in the "), "season", lit(" season")),
        when(col("position") != "", concat(lit("Position: "), "position")),
        when(
            size("team_names") > 0,
            concat(lit("Played for: "), array_join("team_names", ", ")),
        ),
        concat(lit("Games: "), "games"),
        concat(lit("Passing yards: "), "passing_yards"),
        concat(lit("Rushing yards: "), "rushing_yards"),
        concat(lit("Receiving yards: "), "receiving_yards"),
        concat(lit("Best fantasy week: "), "best_week"),
    )
    return seasons.withColumn("document", document).drop("position")


def build_search_index(spark: SparkSession, data_dir: str, index_dir: str) -> None:
    """Write all documents to ``<index_dir>/documents`` and their inverted index to ``<index_dir>/postings``."""
    games = game_documents(spark, data_dir).select(
        concat(lit("game:"), "game_id").alias("doc_id"), "document"
    )
    player_seasons = player_season_documents(spark, data_dir).select(
        concat_ws(":", lit("player"), "player_id", "season").alias("doc_id"), "document"
    )
    terms = regexp_extract_all(lower("document"), lit(TERM), 0)
    documents = games.unionByName(player_seasons).withColumn("length", size(terms))
    metrics = Observation()
    documents.observe(metrics, F.sum("length").alias("terms")).write.mode(
        "overwrite"
    ).parquet(f"{index_dir}/documents")

    # Documents compress so well that file size is a poor estimate of postings volume, so size partitions by token
    # count. Partitioning by doc_id computes term frequencies without shuffling postings and spreads common terms
    # across all files. Sorting each file by term lets searches skip row groups that cannot contain the query terms.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        (metrics.get["terms"] or 0) // TERMS_PER_TASK + 1,
    )
    postings = (
        spark.read.schema(documents.schema)
        .parquet(f"{index_dir}/documents")
        .repartition(num_partitions, "doc_id")
        .select("doc_id", "length", explode(terms).alias("term"))
        .groupBy("term", "doc_id", "length")
        .agg(count("*").alias("occurrences"))
    )
    postings.sortWithinPartitions("term").write.mode("overwrite").parquet(
        f"{index_dir}/postings"
    )


def search_documents(
    spark: SparkSession, index_dir: str, questions: Sequence[str], limit: int = 5
) -> DataFrame:
    """Return the top documents for each question by BM25 score: ``question_no, question, rank, doc_id, ...``."""
    documents = spark.read.parquet(f"{index_dir}/documents")
    postings = spark.read.parquet(f"{index_dir}/postings")
    corpus_size, avg_doc_length = documents.agg(count("*"), avg("length")).first()

    query_terms = spark.createDataFrame(
        list(enumerate(questions, start=1)), "question_no int, question string"
    ).withColumn(
        "term",
        explode(array_distinct(regexp_extract_all(lower("question"), lit(TERM), 0))),
    )
    matches = postings.filter(
        col("term").isin({row.term for row in query_terms.select("term").collect()})
    )
    idf = log(1 + (corpus_size - count("*") + 0.5) / (count("*") + 0.5))
    weighted_terms = (
        matches.groupBy("term").agg(idf.alias("rarity")).join(query_terms, "term")
    )

    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / avg_doc_length)
    term_score = (
        col("rarity")
        * col("occurrences")
        * (BM25_K1 + 1)
        / (col("occurrences") + length_norm)
    )
    score_window = Window.partitionBy("question_no").orderBy(desc("score"), "doc_id")
    # Both broadcasts are bounded by the query size: one row per query term, and ``limit`` hits per question.
    # Round scores so that floating-point summation order cannot affect tie-breaking.
    hits = (
        matches.join(broadcast(weighted_terms), "term")
        .groupBy("question_no", "doc_id")
        .agg(F.round(F.sum(term_score), 6).alias("score"))
        .withColumn("rank", row_number().over(score_window))
        .filter(col("rank") <= limit)
    )
    question = element_at(
        lit(list(questions)).cast("array<string>"), col("question_no")
    )
    return documents.join(broadcast(hits), "doc_id").select(
        "question_no", question.alias("question"), "rank", "doc_id", "score", "document"
    )


def document_retrieval(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str] = SAVED_QUESTIONS,
    limit: int = 5,
) -> DataFrame:
    """Index all game and player season documents in a scratch directory, then search it for ``questions``."""
    index_dir = new_scratch_path(spark, "search-index")
    build_search_index(spark, data_dir, index_dir)
    return search_documents(spark, index_dir, questions, limit)
