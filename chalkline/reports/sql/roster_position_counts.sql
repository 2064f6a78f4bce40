-- Positions within each team's first thirty roster rows.
WITH preview AS (
    SELECT * FROM rosters WHERE team <> ''
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY full_name, player_id, position) <= 30
)
SELECT team AS team_code, coalesce(nullif(position, ''), 'n/a') AS position, count(*) AS players
FROM preview GROUP BY 1, 2
