-- uses: deal_ledger
SELECT CASE grouping(account_id) WHEN 0 THEN 'account' ELSE 'all' END AS scope,
       account_id,
       {sum_money(amount)} AS total_revenue,
       {sum_money(if(month(date) = 3, amount, 0))} AS month_revenue,
       CAST(month_revenue AS DOUBLE) / 10 AS avg_daily_revenue,
       {sum_money(if(date = DATE '2019-03-10', amount, 0))} AS day_revenue
FROM deal_ledger
GROUP BY ROLLUP (account_id)
