-- uses: ad_slot_upsert
SELECT date, pos_type, count(*) AS account_count,
       {sum_counts(views)} AS views, {sum_counts(clicks)} AS clicks, {sum_money(income)} AS income
FROM ad_slot_upsert
GROUP BY date, pos_type
