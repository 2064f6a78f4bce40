-- The headlines of every player's page.
WITH latest AS (
    SELECT * FROM player_stats WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY season DESC, week DESC, recent_team, player_name, position) = 1
), by_season AS (
    SELECT player_id, season, count(*) AS games, min(player_name) AS any_name,
           coalesce(sum(passing_yards), 0)::BIGINT AS passing_yards,
           coalesce(sum(rushing_yards), 0)::BIGINT AS rushing_yards,
           coalesce(sum(receiving_yards), 0)::BIGINT AS receiving_yards,
           coalesce(sum(fantasy_points_ppr::DECIMAL(18, 2)), 0)::DOUBLE AS fantasy_points_ppr
    FROM player_stats GROUP BY player_id, season
), careers AS (
    SELECT player_id, sum(games)::BIGINT AS weekly_rows, min(any_name) AS any_name,
           list(struct_pack(season, games, passing_yards, rushing_yards, receiving_yards) ORDER BY season DESC)
               AS seasons
    FROM by_season GROUP BY player_id
), history AS (
    SELECT player_id, list(recent_team ORDER BY last_season DESC, recent_team) AS codes
    FROM (SELECT player_id, recent_team, max(season) AS last_season FROM player_stats GROUP BY ALL)
    WHERE recent_team IS NOT NULL GROUP BY player_id
), listed AS (
    SELECT player_id, min(birth_date) AS born FROM players GROUP BY player_id
), rostered AS (
    SELECT player_id, first(birth_date ORDER BY season DESC, week DESC, birth_date) AS born
    FROM rosters GROUP BY player_id
)
SELECT player_id, coalesce(player_name, any_name) AS player_name, recent_team AS team_code, position, weekly_rows,
       coalesce(listed.born, rostered.born) AS birth_date, coalesce(codes, []) AS team_history, seasons
FROM latest JOIN careers USING (player_id) LEFT JOIN history USING (player_id)
LEFT JOIN listed USING (player_id) LEFT JOIN rostered USING (player_id)
