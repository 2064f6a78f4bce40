-- The first 200 hits of the three saved game searches.
WITH names AS (
    SELECT team AS code, min(team_name) AS name FROM teams WHERE team <> '' GROUP BY team
), searchable AS (
    SELECT games.*,
           lower(concat(game_id, ' ', season, ' ', week, ' ', home_team, ' ', away_team, ' ',
                        coalesce(h.name, home_team), ' ', coalesce(a.name, away_team), ' ',
                        stadium, ' ', status)) AS words
    FROM games LEFT JOIN names h ON h.code = home_team LEFT JOIN names a ON a.code = away_team
), hits AS (
    SELECT 1 AS search_no, * FROM searchable WHERE season = 2024 AND upper(season_type) = 'REG'
    UNION ALL SELECT 2, * FROM searchable WHERE 'GUEST' IN (home_team, away_team) AND contains(words, 'park')
    UNION ALL SELECT 3, * FROM searchable WHERE week = 1 AND contains(words, '1_g')
)
SELECT search_no,
       row_number() OVER (
           PARTITION BY search_no ORDER BY season DESC, week DESC, game_id, home_team, away_team, stadium
       )::INT AS rank,
       game_id, season, week, home_team, away_team, stadium
FROM hits QUALIFY rank <= 200
