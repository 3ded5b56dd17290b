-- Violent offences by weekday, hour, month and hour of weekday.
WITH violent AS (
    SELECT unnest(['ALL', category]) AS scope, hour(ts)::INT AS hour, month(ts)::INT AS month,
           list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday',
                          'Saturday', 'Sunday'], day_of_week) AS weekday_no
    FROM incidents WHERE category IN ('ASSAULT', 'ROBBERY', 'SEX OFFENSES FORCIBLE')
)
SELECT scope, facet, weekday_no, hour, month, count(*) AS n
FROM (SELECT scope, 'none' AS facet FROM violent
      UNION ALL BY NAME
      SELECT scope, 'weekday' AS facet, weekday_no FROM violent WHERE weekday_no IS NOT NULL
      UNION ALL BY NAME
      SELECT scope, 'hour' AS facet, hour FROM violent WHERE hour IS NOT NULL
      UNION ALL BY NAME
      SELECT scope, 'month' AS facet, month FROM violent WHERE month IS NOT NULL
      UNION ALL BY NAME
      SELECT scope, 'weekday_hour' AS facet, weekday_no, hour FROM violent
      WHERE weekday_no IS NOT NULL AND hour IS NOT NULL)
GROUP BY ALL
