-- Every player's career. The mean is rounded in whole hundredths, so that halves are exact.
WITH latest AS (
    SELECT * FROM player_stats WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY season DESC, week DESC, recent_team, player_name, position) = 1
), totals AS (
    SELECT player_id, min(player_name) AS any_name, count(DISTINCT season) AS seasons_visible,
           min(season) AS first_season, count(*) AS weekly_rows,
           coalesce(sum(passing_yards), 0)::BIGINT AS passing_yards_total,
           coalesce(sum(rushing_yards), 0)::BIGINT AS rushing_yards_total,
           coalesce(sum(receiving_yards), 0)::BIGINT AS receiving_yards_total,
           coalesce(sum(fantasy_points_ppr::DECIMAL(18, 2)), 0)::DOUBLE AS fantasy_points_ppr_total
    FROM player_stats GROUP BY player_id
)
SELECT player_id, coalesce(player_name, any_name) AS player_name, recent_team AS team_code, position,
       seasons_visible, first_season, season AS latest_season, week AS latest_week, weekly_rows,
       passing_yards_total, rushing_yards_total, receiving_yards_total, fantasy_points_ppr_total,
       round(round(fantasy_points_ppr_total * 100) / weekly_rows) / 100 + 0 AS fantasy_points_ppr_avg
FROM totals LEFT JOIN latest USING (player_id)
