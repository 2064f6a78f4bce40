-- The plays since 2011.
SELECT * FROM pbp WHERE season >= 2011
