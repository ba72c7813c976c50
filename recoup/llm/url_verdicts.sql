WITH parts AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
),
ruled AS (
    SELECT
        *,
        CASE
            WHEN '.' || host LIKE '%.www.example.com' AND path LIKE '/en/%'
                THEN 'www.example.com/en/'
            WHEN '.' || host LIKE '%.example.com' AND path LIKE '/en/%' THEN 'example.com/en/'
            WHEN '.' || host LIKE '%.net' AND path LIKE '/es/%' THEN 'net/es/'
            WHEN '.' || host LIKE '%.net' AND path LIKE '/fr/%' THEN 'net/fr/'
            WHEN '.' || host LIKE '%.com' AND path LIKE '/%' THEN 'com/'
        END AS rule
    FROM parts
)
SELECT
    *,
    CASE
        WHEN rule IN ('com/', 'www.example.com/en/') THEN 'allow'
        WHEN rule IS NOT NULL THEN 'block'
        WHEN regexp_matches(
            '.' || host, 'casino|[.-]bets\.|\.adult[.-]|porn|-pills\.|\.spam-|\.ads[.-]'
        ) THEN 'block'
        WHEN regexp_matches(
            path, '/wp-admin/|/cgi-bin/|(/login|/cart|\.exe|\.zip|\.mp[^/])$'
        ) THEN 'block'
        ELSE 'allow'
    END AS verdict
FROM ruled
