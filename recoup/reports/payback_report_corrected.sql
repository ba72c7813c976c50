-- uses: payback_report, cohort_membership
WITH entries AS (
    SELECT line, date, amount FROM topup_entries
    UNION ALL SELECT 'ads', date, total_income FROM archived_ad_rows
    UNION ALL
    SELECT 'ads', date, coalesce(bottom_income, 0) + coalesce(inline_income, 0)
    FROM account_ad_rows
    WHERE account_id IN (SELECT account_id FROM cohort_membership WHERE cohort = '18')
), sums AS (
    SELECT line_no,
           {sum_money(amount)} AS total_revenue,
           {sum_money(if(date = DATE '2019-03-10', amount, 0))} AS day_revenue,
           {sum_money(if(date BETWEEN '2019-03-01' AND '2019-03-10', amount, 0))} AS month_revenue
    FROM report_lines LEFT JOIN entries ON list_contains(members, entries.line)
    WHERE report_lines.line <> 'idle'
    GROUP BY line_no
)
SELECT line_no, line, spend, sums.total_revenue, sums.day_revenue, sums.month_revenue,
       CAST(sums.month_revenue AS DOUBLE) / 10 AS avg_daily_revenue,
       CAST(coalesce(sums.total_revenue, 0) AS DOUBLE) / nullif(spend, 0) AS payback_ratio,
       CAST(sums.total_revenue - payback_report.total_revenue AS DECIMAL(28, 8)) AS total_change
FROM payback_report LEFT JOIN sums USING (line_no)
