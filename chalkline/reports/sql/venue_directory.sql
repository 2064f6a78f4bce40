-- Every stadium with its latest known description and its home advantage.
SELECT stadium_id,
       first(stadium ORDER BY season DESC, week DESC, stadium DESC)
           FILTER (regexp_matches(stadium, '[^\s\p{Z}]')) AS stadium,
       first(roof ORDER BY season DESC, week DESC, roof DESC)
           FILTER (regexp_matches(roof, '[^\s\p{Z}]')) AS roof,
       first(surface ORDER BY season DESC, week DESC, surface DESC)
           FILTER (regexp_matches(surface, '[^\s\p{Z}]')) AS surface,
       min(season) AS first_season, max(season) AS last_season, count(*) AS games,
       avg((home_score > away_score)::INT) FILTER (lower(location) = 'home' AND home_score <> away_score)
           AS home_win_rate
FROM games WHERE regexp_matches(stadium_id, '[^\s\p{Z}]') GROUP BY stadium_id
