-- Place and time as one finite list per incident.
SELECT id, [CASE WHEN isfinite(v) THEN v ELSE 0 END FOR v IN raw] AS features,
       (6 - len([v FOR v IN raw IF isfinite(v)]))::INT AS n_replaced
FROM (SELECT id, [x, y, year(ts), hour(ts), month(ts), day(ts)] AS raw FROM incidents)
