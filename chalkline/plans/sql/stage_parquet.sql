-- The staged plays are exactly the delivered ones.
SELECT * FROM pbp_reload
