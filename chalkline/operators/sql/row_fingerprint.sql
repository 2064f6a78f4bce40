-- The text key and content hash of every play.
SELECT game_id || '|' || play_id AS row_key,
       md5(array_to_string(
           [coalesce(value, '<NULL>') FOR value IN [
               season::TEXT, season_type, week::TEXT, posteam, defteam, qtr::TEXT, down::TEXT, ydstogo::TEXT,
               yardline_100::TEXT, play_type, play_desc, yards_gained::TEXT, touchdown::TEXT,
               total_home_score::TEXT, total_away_score::TEXT]],
           '§')) AS row_hash
FROM pbp
