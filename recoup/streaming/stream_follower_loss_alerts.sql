-- uses: follower_upsert
WITH losing AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY origin_id ORDER BY date) AS INT) AS run
    FROM follower_upsert
    WHERE lost_followers > new_followers
)
SELECT origin_id, min(date) AS start_date, max(date) AS end_date,
       CAST(count(*) AS INTEGER) AS day_count,
       {sum_counts(lost_followers - new_followers)} AS net_loss
FROM losing
GROUP BY origin_id, run
HAVING count(*) >= 5
