-- uses: ad_slot_upsert, novel_ledger, deal_ledger
SELECT account_id, {month_of(date)} AS month,
       {sum_money(if(source = 'ads', amount, 0))} AS ad_revenue,
       {sum_money(if(source = 'novel', amount, 0))} AS novel_revenue,
       {sum_money(if(source = 'deals', amount, 0))} AS deal_revenue,
       {sum_money(amount)} AS total_revenue
FROM (
    SELECT 'ads' AS source, lower(alias) AS account_id, date, income AS amount
    FROM ad_slot_upsert JOIN accounts ON originid = origin_id
    WHERE pos_type IN (1, 4)
    UNION ALL SELECT 'novel', account_id, date, amount FROM novel_ledger
    UNION ALL SELECT 'deals', account_id, date, amount FROM deal_ledger
)
WHERE account_id <> '' AND date <= DATE '2019-03-10'
GROUP BY account_id, month
