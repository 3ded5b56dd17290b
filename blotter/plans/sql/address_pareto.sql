-- Each district's addresses by falling frequency, with running shares.
SELECT district, address,
       CASE WHEN len(string_split(regexp_replace(address, '/$', ''), '/')) = 2
            THEN 'Intersection' ELSE 'Non-Intersection' END AS address_type,
       n, row_number() OVER busiest_first AS address_rank,
       sum(n) OVER busiest_first / sum(n) OVER (PARTITION BY district) AS cumulative_share
FROM (SELECT district, address, count(*) AS n FROM incidents
      WHERE district IS NOT NULL AND address IS NOT NULL GROUP BY ALL)
WINDOW busiest_first AS (PARTITION BY district ORDER BY n DESC, address)
