-- Each player's four totals, ranked for their position. The letters are Passing, rUshing, reCeiving, Fantasy.
WITH latest AS (
    SELECT * FROM player_stats WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY player_id ORDER BY season DESC, week DESC, recent_team, player_name, position) = 1
), totals AS (
    SELECT player_id,
           coalesce(sum(passing_yards), 0)::BIGINT AS passing_yards,
           coalesce(sum(rushing_yards), 0)::BIGINT AS rushing_yards,
           coalesce(sum(receiving_yards), 0)::BIGINT AS receiving_yards,
           coalesce(sum(fantasy_points_ppr::DECIMAL(18, 2)), 0)::DOUBLE AS fantasy_points_ppr
    FROM player_stats GROUP BY player_id
), by_metric AS (
    SELECT *, 'passing_yards' AS metric, passing_yards::DOUBLE AS value FROM totals
    UNION ALL SELECT *, 'rushing_yards', rushing_yards FROM totals
    UNION ALL SELECT *, 'receiving_yards', receiving_yards FROM totals
    UNION ALL SELECT *, 'fantasy_points_ppr', fantasy_points_ppr FROM totals
), labels(metric, label, letter) AS (
    VALUES ('passing_yards', 'Passing Yards', 'P'), ('rushing_yards', 'Rushing Yards', 'U'),
           ('receiving_yards', 'Receiving Yards', 'C'), ('fantasy_points_ppr', 'Fantasy PPR', 'F')
)
SELECT player_id, label,
       instr(CASE upper(position) WHEN 'QB' THEN 'PFUC' WHEN 'RB' THEN 'UCFP' WHEN 'WR' THEN 'CFUP'
                  WHEN 'TE' THEN 'CFPU' WHEN 'K' THEN 'FPUC' ELSE 'PUCF' END, letter)::INT AS rank,
       value
FROM by_metric JOIN labels USING (metric) JOIN latest USING (player_id)
