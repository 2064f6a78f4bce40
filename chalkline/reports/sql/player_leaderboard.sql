-- The first 200 players in each of the six orders.
WITH latest AS (
    SELECT * FROM player_stats WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY season DESC, week DESC, recent_team, player_name, position) = 1
), totals AS (
    SELECT player_id, min(player_name) AS any_name,
           coalesce(sum(passing_yards), 0)::BIGINT AS passing_yards,
           coalesce(sum(rushing_yards), 0)::BIGINT AS rushing_yards,
           coalesce(sum(receiving_yards), 0)::BIGINT AS receiving_yards,
           coalesce(sum(fantasy_points_ppr::DECIMAL(18, 2)), 0)::DOUBLE AS fantasy_points_ppr
    FROM player_stats GROUP BY player_id
), careers AS (
    SELECT totals.*, coalesce(player_name, any_name) AS player_name, season, week
    FROM totals LEFT JOIN latest USING (player_id)
), by_metric AS (
    SELECT *, 'passing_yards' AS metric, passing_yards::DOUBLE AS value FROM careers
    UNION ALL SELECT *, 'rushing_yards', rushing_yards FROM careers
    UNION ALL SELECT *, 'receiving_yards', receiving_yards FROM careers
    UNION ALL SELECT *, 'fantasy_points_ppr', fantasy_points_ppr FROM careers
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY metric ORDER BY value DESC, player_name, player_id) AS place
    FROM by_metric
    UNION ALL SELECT *, 'player_name', NULL, row_number() OVER (ORDER BY player_name, player_id) FROM careers
    UNION ALL SELECT *, 'latest', NULL, row_number() OVER (ORDER BY season DESC, week DESC, player_name, player_id)
    FROM careers
)
SELECT metric AS sort_key, place::INT AS rank, player_id, player_name,
       season AS latest_season, week AS latest_week, value
FROM ranked WHERE place <= 200
