-- The headlines of every team's page.
WITH names AS (
    SELECT team AS code, min(team_name) AS name FROM teams WHERE team <> '' GROUP BY team
), sides AS (
    SELECT * FROM (SELECT home_team AS code, * FROM games UNION ALL SELECT away_team, * FROM games)
    WHERE regexp_matches(code, '[^\s\p{Z}]')
), codes AS (
    SELECT team AS code FROM teams WHERE team <> ''
    UNION SELECT team FROM rosters WHERE team <> ''
    UNION SELECT code FROM sides
    UNION SELECT recent_team FROM player_stats
          WHERE recent_team <> '' AND NOT EXISTS (SELECT 1 FROM rosters WHERE team <> '')
), played AS (
    SELECT code, games.*,
           (code = home_team AND home_score > away_score) OR (code = away_team AND away_score > home_score) AS won,
           (code = home_team AND home_score < away_score) OR (code = away_team AND away_score < home_score) AS lost,
           if(code = home_team, home_score, away_score) AS scored,
           if(code = home_team, away_score, home_score) AS conceded
    FROM (SELECT DISTINCT code FROM sides) JOIN games ON code = home_team OR code = away_team
), schedule AS (
    SELECT code, count(*) AS games, count(*) FILTER (won) AS wins, count(*) FILTER (lost) AS losses,
           list(game_id ORDER BY season DESC, week DESC, game_id)[:12] AS game_ids
    FROM played GROUP BY code
), listed AS (
    SELECT team AS code, list(player_id ORDER BY full_name, player_id)[:30] AS player_ids FROM rosters GROUP BY team
), totals AS (
    SELECT recent_team AS code, player_id, player_name, sum(coalesce(passing_yards, 0)) AS passing,
           sum(coalesce(rushing_yards, 0)) AS rushing, sum(coalesce(receiving_yards, 0)) AS receiving
    FROM player_stats GROUP BY ALL
), leaders AS (
    SELECT code, list(player_id ORDER BY passing DESC, player_name, player_id)[:5] AS passers,
           list(player_id ORDER BY rushing DESC, player_name, player_id)[:5] AS rushers,
           list(player_id ORDER BY receiving DESC, player_name, player_id)[:5] AS receivers
    FROM totals GROUP BY code
)
SELECT code AS team_code, coalesce(name, code) AS team_name,
       coalesce(games, 0) AS games, coalesce(wins, 0) AS wins, coalesce(losses, 0) AS losses,
       coalesce(game_ids, []) AS recent_game_ids, coalesce(player_ids, []) AS roster_ids,
       coalesce(passers, []) AS passing_leaders, coalesce(rushers, []) AS rushing_leaders,
       coalesce(receivers, []) AS receiving_leaders
FROM codes LEFT JOIN names USING (code) LEFT JOIN schedule USING (code)
LEFT JOIN listed USING (code) LEFT JOIN leaders USING (code)
