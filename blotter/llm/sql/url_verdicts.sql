WITH rules (verdict, host, path) AS (
    VALUES
        ('block', 'net', '/'),
        ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
), located AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT
    page_id,
    page.host,
    page.path,
    rules.host || rules.path AS rule,
    coalesce(rules.verdict, if(list_has_any(
        regexp_split_to_array(page.host, '[^a-z]+'),
        ['ads', 'adult', 'bets', 'casino', 'pills', 'poker', 'porn', 'spam', 'viagra', 'xxx']
    ), 'block', 'allow')) AS verdict
FROM located AS page
LEFT JOIN rules
    ON ends_with('.' || page.host, '.' || rules.host) AND starts_with(page.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rules.host || rules.path) DESC) = 1
