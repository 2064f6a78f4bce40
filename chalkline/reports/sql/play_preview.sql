-- The first 25 plays of every game.
SELECT game_id,
       row_number() OVER (
           PARTITION BY game_id ORDER BY play_id, qtr, posteam, down, ydstogo, yardline_100, play_desc, epa
       )::INT AS rank,
       play_id, qtr, posteam, down, ydstogo, yardline_100, play_desc, epa
FROM pbp QUALIFY rank <= 25
