-- uses: ad_slot_upsert
WITH monthly AS (
    SELECT origin_id, pos_type, {month_of(date)} AS month, count(*) AS day_count,
           {sum_counts(views)} AS views, {sum_counts(clicks)} AS clicks,
           {sum_money(income)} AS income
    FROM ad_slot_upsert
    WHERE pos_type IN (1, 4) AND views IS NOT NULL AND clicks IS NOT NULL AND income IS NOT NULL
    GROUP BY origin_id, pos_type, month
)
SELECT *, clicks / nullif(views, 0) AS click_rate,
       1000 * CAST(income AS DOUBLE) / nullif(views, 0) AS income_per_mille,
       1000 * CAST(sum(income) OVER portfolio AS DOUBLE) / nullif(sum(views) OVER portfolio, 0)
           AS portfolio_per_mille
FROM monthly
WINDOW portfolio AS (PARTITION BY pos_type, month)
