-- uses: ad_slot_upsert
WITH priced AS (
    FROM ad_slot_upsert WHERE pos_type IN (1, 4) AND income IS NOT NULL
)
SELECT origin_id, pos_type, this.date, this.income, count(*) AS baseline_days,
       avg(CAST(past.income AS DOUBLE)) AS baseline_mean, stddev_samp(past.income) AS baseline_sd,
       (this.income - baseline_mean) / baseline_sd AS score
FROM priced AS this JOIN priced AS past USING (origin_id, pos_type)
WHERE this.date - past.date BETWEEN 1 AND 28
GROUP BY origin_id, pos_type, this.date, this.income
HAVING baseline_days >= 14 AND min(past.income) < max(past.income) AND abs(score) > 4
