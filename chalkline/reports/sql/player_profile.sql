-- Each player's profile fields, from the first column and source that has a value.
WITH listed AS (
    SELECT * FROM players
    QUALIFY row_number() OVER (
        PARTITION BY player_id
        ORDER BY birth_date, college_name, college, status, height, weight, rookie_year,
                 draft_club, draft_round, draft_number) = 1
), rostered AS (
    SELECT * FROM rosters
    QUALIFY row_number() OVER (
        PARTITION BY player_id
        ORDER BY season DESC, week DESC, birth_date, college, status, height, weight, entry_year) = 1
), offers AS (
    SELECT player_id,
           unnest(['birth_date', 'college', 'college', 'status', 'height', 'weight', 'rookie_year',
                   'draft_team', 'draft_round', 'draft_pick']) AS field,
           unnest([birth_date::TEXT, college_name, college, status, height::TEXT, weight::TEXT, rookie_year::TEXT,
                   draft_club, draft_round::TEXT, draft_number::TEXT]) AS offer,
           unnest(range(10)) AS priority
    FROM listed
    UNION ALL
    SELECT player_id, unnest(['birth_date', 'college', 'status', 'height', 'weight', 'rookie_year']),
           unnest([birth_date::TEXT, college, status, height::TEXT, weight::TEXT, entry_year::TEXT]), 10
    FROM rostered
)
SELECT player_id, field, arg_min(offer, priority) AS value
FROM offers
WHERE regexp_matches(offer, '[^\s\p{Z}]') AND player_id IN (SELECT player_id FROM player_stats)
GROUP BY player_id, field
