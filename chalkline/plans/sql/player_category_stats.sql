-- One row per weekly row and category in which it has a figure.
WITH categorized AS (
    SELECT *, 'passing' AS stat_category,
           to_json(struct_pack(attempts, completions, passing_yards, passing_tds, interceptions, sacks)) AS figures
    FROM player_stats
    UNION ALL SELECT *, 'rushing', to_json(struct_pack(carries, rushing_yards, rushing_tds)) FROM player_stats
    UNION ALL SELECT *, 'receiving', to_json(struct_pack(targets, receptions, receiving_yards, receiving_tds))
    FROM player_stats
    UNION ALL SELECT *, 'kicking', to_json(struct_pack(fg_made, fg_att, pat_made, pat_att)) FROM player_stats
)
SELECT season, season_type, week, player_id, recent_team, opponent_team, position, stat_category,
       figures::TEXT AS stats_json
FROM categorized WHERE regexp_matches(figures::TEXT, '[1-9]')
