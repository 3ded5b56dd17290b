-- Each map cell's incidents, leading category and busiest hour.
WITH placed AS (
    SELECT round_even(x / 0.005::DOUBLE, 0)::BIGINT AS cell_x,
           round_even(y / 0.005::DOUBLE, 0)::BIGINT AS cell_y, category, hour(ts)::INT AS hour
    FROM incidents WHERE x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90
), leaders AS (
    SELECT cell_x, cell_y, category, count(*) AS top_n FROM placed WHERE category IS NOT NULL
    GROUP BY cell_x, cell_y, category
    QUALIFY row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY count(*) DESC, category) = 1
), busiest AS (
    SELECT cell_x, cell_y, hour FROM placed WHERE hour IS NOT NULL
    GROUP BY cell_x, cell_y, hour
    QUALIFY row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY count(*) DESC, hour) = 1
)
SELECT cell_x, cell_y, n, category AS top_category, top_n / n AS top_share, hour AS peak_hour
FROM (SELECT cell_x, cell_y, count(*) AS n FROM placed GROUP BY ALL)
LEFT JOIN leaders USING (cell_x, cell_y)
LEFT JOIN busiest USING (cell_x, cell_y)
