-- Every team's weekly points, newest first.
SELECT team AS team_code,
       row_number() OVER (PARTITION BY team ORDER BY season DESC, week DESC, points_for, points_against) AS seq,
       season, week, points_for, points_against
FROM team_week_stats WHERE team <> ''
