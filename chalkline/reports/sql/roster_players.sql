-- The first 200 roster rows of the two saved roster searches.
WITH selected AS (
    SELECT 1 AS search_no, * FROM rosters
    UNION ALL SELECT 2, * FROM rosters
    WHERE team = 'GUEST' AND upper(position) = 'WR'
      AND contains(lower(concat_ws(' ', player_id, full_name, team)), 'ar')
)
SELECT search_no,
       row_number() OVER (PARTITION BY search_no ORDER BY full_name, player_id, team, position)::INT AS rank,
       player_id, full_name AS player_name, team AS team_code, position,
       0::BIGINT AS seasons_visible, 0::BIGINT AS weekly_rows,
       NULL::INT AS latest_season, NULL::DOUBLE AS fantasy_points_ppr_total
FROM selected QUALIFY rank <= 200
