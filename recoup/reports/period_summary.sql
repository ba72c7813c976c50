-- uses: revenue_entries, post_upgrade_deals
WITH entries AS (
    SELECT line AS ledger, date, amount FROM revenue_entries
    UNION ALL SELECT 'post_upgrade_deals', date, amount FROM post_upgrade_deals
)
SELECT ledger,
       {sum_money(amount)} AS total_revenue,
       {sum_money(if(date = DATE '2019-03-10', amount, 0))} AS day_revenue,
       {sum_money(if(month(date) = 3, amount, 0))} AS month_revenue,
       CAST(month_revenue AS DOUBLE) / 10 AS avg_daily_revenue
FROM (VALUES ('novel'), ('ads'), ('dispatch'), ('post_upgrade_deals')) AS ledgers(ledger)
LEFT JOIN entries USING (ledger)
GROUP BY ledger
