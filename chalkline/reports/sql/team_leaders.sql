-- Each team's five all-time leaders in each metric.
WITH totals AS (
    SELECT recent_team AS team_code, player_id, player_name,
           coalesce(sum(passing_yards), 0)::BIGINT AS passing_yards,
           coalesce(sum(rushing_yards), 0)::BIGINT AS rushing_yards,
           coalesce(sum(receiving_yards), 0)::BIGINT AS receiving_yards,
           coalesce(sum(fantasy_points_ppr::DECIMAL(18, 2)), 0)::DOUBLE AS fantasy_points_ppr
    FROM player_stats WHERE recent_team <> '' GROUP BY ALL
), by_metric AS (
    SELECT *, 'passing_yards' AS metric, passing_yards::DOUBLE AS value FROM totals
    UNION ALL SELECT *, 'rushing_yards', rushing_yards FROM totals
    UNION ALL SELECT *, 'receiving_yards', receiving_yards FROM totals
    UNION ALL SELECT *, 'fantasy_points_ppr', fantasy_points_ppr FROM totals
)
SELECT team_code, metric,
       row_number() OVER (PARTITION BY team_code, metric ORDER BY value DESC, player_name, player_id)::INT AS rank,
       player_id, player_name, value
FROM by_metric QUALIFY rank <= 5
