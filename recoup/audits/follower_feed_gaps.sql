-- uses: ad_slot_upsert
WITH gaps AS (
    SELECT originid, ref_date + 1 AS gap_start,
           lead(ref_date) OVER (PARTITION BY originid ORDER BY ref_date) - 1 AS gap_end
    FROM follower_daily
    QUALIFY gap_start <= gap_end
)
SELECT originid AS origin_id, gap_start, gap_end, CAST(gap_end - gap_start + 1 AS INT) AS gap_days,
       count(DISTINCT date) AS ad_days, {sum_money(income)} AS ad_income
FROM gaps
LEFT JOIN (FROM ad_slot_upsert WHERE pos_type IN (1, 4)) AS slots
    ON slots.origin_id = originid AND date BETWEEN gap_start AND gap_end
GROUP BY originid, gap_start, gap_end
