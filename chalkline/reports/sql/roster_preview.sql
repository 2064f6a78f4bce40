-- Each team's first thirty roster rows by name.
SELECT team AS team_code,
       row_number() OVER (PARTITION BY team ORDER BY full_name, player_id, position)::INT AS rank,
       player_id, full_name AS player_name, position
FROM rosters WHERE team <> '' QUALIFY rank <= 30
