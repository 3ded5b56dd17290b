-- The incidents at the hand-picked row positions.
WITH listed AS (
    SELECT range(1, 30001) || [30024, 33954, 37298, 41097, 41980, 44479, 48707, 48837, 49306, 53715,
                               93717, 102637, 102645, 102678, 102919, 103517, 103712, 107734,
                               148476, 148476, 192191, 205046, 252094, 279792, 316491, 317527,
                               332821, 337881] AS picks
)
SELECT pick_no, row_position, id, category
FROM (SELECT generate_subscripts(picks, 1) AS pick_no, unnest(picks) AS row_position FROM listed)
JOIN (SELECT row_number() OVER (ORDER BY id) AS row_position, * FROM incidents) USING (row_position)
