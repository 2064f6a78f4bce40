-- The first and last plausible day of every week and season.
WITH dated AS (
    SELECT *, if(gameday >= make_date(season, 8, 1) AND gameday < make_date(season + 1, 3, 1), gameday, NULL) AS day
    FROM games WHERE season IS NOT NULL AND week IS NOT NULL
)
SELECT season, upper(season_type) AS season_type, week, min(day) AS week_start, max(day) AS week_end,
       count(*) AS games, count(*) - count(day) AS undated,
       (SELECT min(day) FROM dated s WHERE s.season = dated.season) AS season_start,
       (SELECT max(day) FROM dated s WHERE s.season = dated.season) AS season_end
FROM dated GROUP BY 1, 2, 3
