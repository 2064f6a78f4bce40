-- Each player id's person, by following shared external ids as far as they lead.
WITH RECURSIVE held AS (
    SELECT player_id, entry FROM (SELECT player_id, unnest(external_ids) AS entry FROM players)
    WHERE entry.source <> '' AND entry.external_id <> ''
), links AS (
    SELECT DISTINCT a.player_id AS near, b.player_id AS far FROM held a JOIN held b USING (entry)
), reached(player_id, other) AS (
    SELECT DISTINCT player_id, player_id FROM players
    UNION
    SELECT player_id, far FROM reached JOIN links ON near = other
)
SELECT player_id, min(other) AS entity_id, count(*) AS player_ids FROM reached GROUP BY player_id
