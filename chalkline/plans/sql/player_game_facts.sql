-- Each distinct weekly row with its person, its game and the position listed at that time.
WITH RECURSIVE held AS (
    SELECT player_id, entry FROM (SELECT player_id, unnest(external_ids) AS entry FROM players)
    WHERE entry.source <> '' AND entry.external_id <> ''
), links AS (
    SELECT DISTINCT a.player_id AS near, b.player_id AS far FROM held a JOIN held b USING (entry)
), reached(player_id, other) AS (
    SELECT DISTINCT player_id, player_id FROM players
    UNION
    SELECT player_id, far FROM reached JOIN links ON near = other
), tied AS (
    SELECT season, season_type, week, player_id, recent_team, fantasy_points_ppr,
           (SELECT min(other) FROM reached r WHERE r.player_id = s.player_id) AS entity_id,
           (SELECT if(count(DISTINCT game_id) = 1, min(game_id), NULL) FROM games g
            WHERE g.season = s.season AND g.week = s.week AND upper(g.season_type) = upper(s.season_type)
              AND (home_team = recent_team AND away_team = opponent_team
                   OR away_team = recent_team AND home_team = opponent_team)) AS game_id,
           (SELECT r.position FROM rosters r
            WHERE r.player_id = s.player_id AND r.season = s.season AND r.team = s.recent_team
              AND r.position <> '' AND r.week <= s.week
            ORDER BY r.week DESC, r.position LIMIT 1) AS roster_position
    FROM (SELECT DISTINCT * FROM player_stats) s
)
SELECT *, CASE WHEN entity_id IS NULL THEN 'unknown_player' WHEN game_id IS NULL THEN 'unknown_game'
               WHEN count(*) OVER (PARTITION BY season, game_id, recent_team, entity_id) > 1 THEN 'conflict'
               ELSE 'mapped' END AS verdict
FROM tied
