-- uses: ad_slot_upsert
WITH reported AS (
    SELECT originid AS origin_id, ref_date AS date, pos_type,
           {from_cents(income)} AS early_income, true AS in_time
    FROM ad_slot_daily
    WHERE loaded_at < ref_date + 2
    QUALIFY row_number() OVER (
        PARTITION BY originid, ref_date, pos_type ORDER BY loaded_at DESC, income DESC NULLS LAST
    ) = 1
)
SELECT date, count(*) AS key_count, count(*) - count(in_time) AS late_keys,
       count(in_time) FILTER (early_income IS DISTINCT FROM income) AS corrected_keys,
       {sum_money(early_income)} AS reported_income, {sum_money(income)} AS final_income,
       CAST(final_income - reported_income AS DECIMAL(28, 8)) AS change
FROM ad_slot_upsert LEFT JOIN reported USING (origin_id, date, pos_type)
WHERE pos_type IN (1, 4)
GROUP BY date
