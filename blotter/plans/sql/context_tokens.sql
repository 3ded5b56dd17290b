-- Categorical tokens of every unlabelled incident.
SELECT id, strftime(ts, 'A %Y') AS year_token, strftime(ts, 'M %m') AS month_token,
       strftime(ts, 'D %d') AS day_token, 'DD ' || strftime(ts, '%d')[1] AS decade_token,
       CASE WHEN hour(ts) >= 18 THEN 'EVENING' WHEN hour(ts) >= 13 THEN 'AFTERNOON'
            WHEN hour(ts) >= 9 THEN 'MORNING' WHEN hour(ts) >= 5 THEN 'PRE-JOB'
            WHEN hour(ts) >= 0 THEN 'NIGHT' END AS day_part,
       try_cast(round_even(x / 0.005::DOUBLE, 0) AS BIGINT) AS cell_x,
       try_cast(round_even(y / 0.005::DOUBLE, 0) AS BIGINT) AS cell_y,
       cell_x || ' ' || cell_y AS cell_key
FROM unlabelled_incidents
