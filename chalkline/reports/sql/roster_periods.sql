-- Membership periods, found as islands: two row numbers keep their distance while the state stays the same.
WITH listings AS (
    SELECT * FROM rosters WHERE player_id IS NOT NULL AND season IS NOT NULL AND week IS NOT NULL AND team <> ''
    QUALIFY row_number() OVER (PARTITION BY player_id, season, week ORDER BY team, status) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY season, week)
              - row_number() OVER (PARTITION BY player_id, season, team, status ORDER BY week) AS island
    FROM listings
), periods AS (
    SELECT player_id, season, team, status,
           min(week) AS valid_from_week, max(week) AS valid_to_week, count(*) AS weeks_listed
    FROM islands GROUP BY player_id, season, team, status, island
)
SELECT player_id, row_number() OVER (PARTITION BY player_id ORDER BY season, valid_from_week)::INT AS period_no,
       * EXCLUDE (player_id),
       row_number() OVER (PARTITION BY player_id ORDER BY season DESC, valid_from_week DESC) = 1 AS is_current
FROM periods
