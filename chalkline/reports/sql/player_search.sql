-- The first 200 hits of the three saved player searches, with totals over the matching weeks.
WITH selected AS (
    SELECT 1 AS search_no, * FROM player_stats WHERE recent_team = 'GUEST' AND upper(position) = 'QB'
    UNION ALL SELECT 2, * FROM player_stats
    WHERE season = 2024 AND contains(lower(concat_ws(' ', player_id, player_name, recent_team)), 'var')
    UNION ALL SELECT 3, * FROM player_stats
    WHERE contains(lower(concat_ws(' ', player_id, player_name, recent_team)), 'é')
), latest AS (
    SELECT * FROM selected WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY search_no, player_id ORDER BY season DESC, week DESC, recent_team, player_name, position) = 1
), totals AS (
    SELECT search_no, player_id, min(player_name) AS any_name, count(*) AS weekly_rows,
           coalesce(sum(passing_yards), 0)::BIGINT AS passing_yards_total,
           coalesce(sum(fantasy_points_ppr::DECIMAL(18, 2)), 0)::DOUBLE AS fantasy_points_ppr_total
    FROM selected GROUP BY search_no, player_id
)
SELECT search_no,
       row_number() OVER (PARTITION BY search_no ORDER BY coalesce(l.player_name, any_name), player_id)::INT
           AS rank,
       player_id, coalesce(l.player_name, any_name) AS player_name, recent_team AS team_code,
       weekly_rows, passing_yards_total, fantasy_points_ppr_total
FROM totals LEFT JOIN latest l USING (search_no, player_id) QUALIFY rank <= 200
