-- The ten best players of each regular season in each metric.
WITH totals AS (
    SELECT season, player_id, min(player_name) AS player_name, count(*) AS games,
           coalesce(sum(passing_yards), 0)::BIGINT AS passing_yards,
           coalesce(sum(rushing_yards), 0)::BIGINT AS rushing_yards,
           coalesce(sum(receiving_yards), 0)::BIGINT AS receiving_yards,
           coalesce(sum(fantasy_points_ppr::DECIMAL(18, 2)), 0)::DOUBLE AS fantasy_points_ppr
    FROM player_stats WHERE player_id IS NOT NULL AND season IS NOT NULL AND upper(season_type) = 'REG'
    GROUP BY season, player_id
), by_metric AS (
    SELECT *, 'passing_yards' AS metric, passing_yards::DOUBLE AS value FROM totals
    UNION ALL SELECT *, 'rushing_yards', rushing_yards FROM totals
    UNION ALL SELECT *, 'receiving_yards', receiving_yards FROM totals
    UNION ALL SELECT *, 'fantasy_points_ppr', fantasy_points_ppr FROM totals
)
SELECT season, metric, row_number() OVER (PARTITION BY season, metric ORDER BY value DESC, player_id)::INT AS rank,
       player_id, player_name, games, value
FROM by_metric QUALIFY rank <= 10
