-- The play rows of each season.
SELECT season, count(*) AS plays FROM pbp GROUP BY season
