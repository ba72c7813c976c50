-- uses: ad_slot_upsert
WITH RECURSIVE cells AS (
    SELECT origin_id, CAST(date AS VARCHAR) AS day, views, CAST(income AS DOUBLE) AS income
    FROM ad_slot_upsert
    WHERE pos_type IN (1, 4) AND views > 0 AND income > 0
), sides AS (
    SELECT 'account' AS kind, origin_id AS label, day AS partner, views, income FROM cells
    UNION ALL SELECT 'day', day, origin_id, views, income FROM cells
), steps AS (
    SELECT DISTINCT 0 AS step, 'day' AS kind, day AS label, CAST(1 AS DOUBLE) AS factor,
           CAST(0 AS BIGINT) AS row_count
    FROM cells
    UNION ALL
    SELECT step + 1, sides.kind, sides.label, sum(income) / sum(views * factor), count(*)
    FROM steps JOIN sides ON sides.partner = steps.label AND sides.kind <> steps.kind
    WHERE step < 20
    GROUP BY step, sides.kind, sides.label
)
SELECT kind, label, factor, row_count FROM steps WHERE step >= 19
