-- The headline measures of the three explorers, each over its listing after the limit.
WITH sides AS (
    SELECT * FROM (SELECT home_team AS code, * FROM games UNION ALL SELECT away_team, * FROM games)
    WHERE regexp_matches(code, '[^\s\p{Z}]')
), codes AS (
    SELECT team AS code FROM teams WHERE team <> ''
    UNION SELECT team FROM rosters WHERE team <> ''
    UNION SELECT code FROM sides
), latest AS (
    SELECT * FROM player_stats WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY season DESC, week DESC, recent_team, player_name, position) = 1
), game_listing AS (
    SELECT * FROM games
    ORDER BY season DESC, week DESC, game_id, home_team, away_team, home_score, away_score LIMIT 200
), player_listing AS (
    SELECT recent_team, position, season
    FROM (SELECT player_id, min(player_name) AS any_name FROM player_stats GROUP BY player_id)
    LEFT JOIN latest USING (player_id)
    ORDER BY coalesce(player_name, any_name), player_id LIMIT 200
)
SELECT 'games' AS explorer, 'rows' AS measure, count(*) AS value FROM game_listing
UNION ALL SELECT 'games', 'seasons', count(DISTINCT season) FROM game_listing
UNION ALL SELECT 'games', 'teams', count(DISTINCT code)
          FROM (SELECT unnest([home_team, away_team]) AS code FROM game_listing)
          WHERE regexp_matches(code, '[^\s\p{Z}]')
UNION ALL SELECT 'games', 'scored', count(coalesce(home_score, away_score)) FROM game_listing
UNION ALL SELECT 'teams', 'rows', count(*) FROM codes
UNION ALL SELECT 'teams', 'games', count(*) FROM sides
UNION ALL SELECT 'teams', 'weeks', count(DISTINCT season || '/' || week || '/' || code) FROM sides
UNION ALL SELECT 'teams', 'players', count(player_id)
          FROM (SELECT DISTINCT team, player_id FROM rosters WHERE team <> '')
UNION ALL SELECT 'players', 'rows', count(*) FROM player_listing
UNION ALL SELECT 'players', 'teams', count(DISTINCT recent_team)
          FROM player_listing WHERE regexp_matches(recent_team, '[^\s\p{Z}]')
UNION ALL SELECT 'players', 'positions', count(DISTINCT position)
          FROM player_listing WHERE regexp_matches(position, '[^\s\p{Z}]')
UNION ALL SELECT 'players', 'seasons', count(DISTINCT season) FROM player_listing
