-- Plays and expected points added per game and team. Scaling before dividing keeps an exact half exact.
WITH names AS (
    SELECT team AS code, min(team_name) AS name FROM teams WHERE team <> '' GROUP BY team
)
SELECT game_id, posteam AS team_code, coalesce(name, posteam) AS team_name, count(*) AS plays,
       round(coalesce(sum(epa), 0) * 1000 / count(*)) / 1000 + 0 AS avg_epa,
       round(coalesce(sum(epa), 0) * 1000) / 1000 + 0 AS total_epa
FROM pbp LEFT JOIN names ON code = posteam
GROUP BY game_id, posteam, name
