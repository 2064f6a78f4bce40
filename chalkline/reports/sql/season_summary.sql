-- Each season's games, weeks, types and weeks per type.
WITH week_groups AS (
    SELECT season, season_type, week, count(*) AS games FROM games WHERE season IS NOT NULL GROUP BY ALL
), labelled AS (
    SELECT season, coalesce(nullif(season_type, ''), 'UNK') AS label, count(*) AS weeks
    FROM week_groups GROUP BY ALL
)
SELECT season, sum(games)::BIGINT AS games, count(*) AS weeks,
       coalesce(list(DISTINCT season_type ORDER BY season_type) FILTER (season_type <> ''), []) AS season_types,
       (SELECT list({'season_type': label, 'weeks': l.weeks} ORDER BY label)
        FROM labelled l WHERE l.season = w.season) AS weeks_by_type
FROM week_groups w GROUP BY season
