WITH spaced AS (
    SELECT *,
           update_time - lag(update_time) OVER (PARTITION BY originid ORDER BY update_time) AS gap
    FROM notifications
    WHERE update_time IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 30 MINUTE)
               OVER (PARTITION BY originid ORDER BY update_time) AS burst
    FROM spaced
)
SELECT originid AS origin_id, min(update_time) AS started_at, max(update_time) AS ended_at,
       count(*) AS notice_count, count(DISTINCT title) AS title_count
FROM numbered
GROUP BY originid, burst
HAVING count(*) >= 3
