-- Every player's latest weekly row.
WITH latest AS (
    SELECT * FROM player_stats WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY season DESC, week DESC, recent_team, player_name, position) = 1
)
SELECT player_id, player_name, recent_team AS team_code, position, season AS latest_season, week AS latest_week
FROM latest
