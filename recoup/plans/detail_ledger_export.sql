-- uses: deal_ledger, upgrade_dates, ad_revenue_with_history, dispatch_ledger, novel_ledger
SELECT dataset, CAST(date_trunc('month', date) AS DATE) AS month,
       count(*) AS row_count, count(*) - count(exported.amount) AS null_amounts,
       {sum_money(exported.amount)} AS amount,
       strftime(min(date), '%Y/%m/%d') AS first_date
FROM (
    SELECT 'all_deals' AS dataset, date, amount FROM deal_ledger
    UNION ALL SELECT 'upgrades', CAST(upgraded_at AS DATE), NULL FROM upgrade_dates
    UNION ALL SELECT 'ads', date, total_income FROM ad_revenue_with_history
    UNION ALL SELECT 'dispatch', date, amount FROM dispatch_ledger
    UNION ALL SELECT 'novel', date, amount FROM novel_ledger
) AS exported
GROUP BY dataset, month
