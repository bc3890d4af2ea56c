SELECT column_name, n_values, n_values = 0 AND n_rows > 0 AS dropped, n_rows
FROM (
    UNPIVOT (SELECT count(COLUMNS(*)), count(*) AS n_rows FROM video_statistics)
    ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n_values)
