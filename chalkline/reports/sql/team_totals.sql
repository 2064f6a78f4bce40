-- Every team's all-time totals, preferring the team-week feed to the schedule.
WITH sides AS (
    SELECT * FROM (SELECT home_team AS code, * FROM games UNION ALL SELECT away_team, * FROM games)
    WHERE regexp_matches(code, '[^\s\p{Z}]')
), codes AS (
    SELECT team AS code FROM teams WHERE team <> ''
    UNION SELECT team FROM rosters WHERE team <> ''
    UNION SELECT code FROM sides
), played AS (
    SELECT code, games.*,
           (code = home_team AND home_score > away_score) OR (code = away_team AND away_score > home_score) AS won,
           (code = home_team AND home_score < away_score) OR (code = away_team AND away_score < home_score) AS lost,
           if(code = home_team, home_score, away_score) AS scored,
           if(code = home_team, away_score, home_score) AS conceded
    FROM (SELECT DISTINCT code FROM sides) JOIN games ON code = home_team OR code = away_team
), schedule AS (
    SELECT code, count(*) FILTER (won) AS wins, count(*) FILTER (lost) AS losses,
           sum(coalesce(scored, 0)) AS scored, sum(coalesce(conceded, 0)) AS conceded
    FROM played GROUP BY code
), feed AS (
    SELECT team AS code, count(DISTINCT season) AS seasons, count(*) AS weeks,
           sum(points_for) AS points_for, sum(points_against) AS points_against
    FROM team_week_stats GROUP BY team
)
SELECT code AS team_code, coalesce(seasons, 0) AS seasons_visible, coalesce(weeks, 0) AS weeks_visible,
       coalesce(points_for, scored)::BIGINT AS points_for_total,
       coalesce(points_against, conceded)::BIGINT AS points_against_total,
       wins AS wins_total, losses AS losses_total
FROM codes LEFT JOIN feed USING (code) LEFT JOIN schedule USING (code)
