-- Every player's totals per season.
SELECT player_id, season, count(*) AS games,
       coalesce(sum(passing_yards), 0)::BIGINT AS passing_yards,
       coalesce(sum(rushing_yards), 0)::BIGINT AS rushing_yards,
       coalesce(sum(receiving_yards), 0)::BIGINT AS receiving_yards,
       coalesce(sum(fantasy_points_ppr::DECIMAL(18, 2)), 0)::DOUBLE AS fantasy_points_ppr
FROM player_stats WHERE player_id IS NOT NULL GROUP BY player_id, season
