-- uses: revenue_entries, report_lines
WITH sums AS (
    SELECT line_no,
           {sum_money(amount)} AS total_revenue,
           {sum_money(if(date = DATE '2019-03-10', amount, 0))} AS day_revenue,
           {sum_money(if(month(date) = 3, amount, 0))} AS month_revenue
    FROM report_lines LEFT JOIN revenue_entries ON list_contains(members, revenue_entries.line)
    WHERE report_lines.line <> 'idle'
    GROUP BY line_no
)
SELECT line_no, line, spend, total_revenue, day_revenue, month_revenue,
       CAST(month_revenue AS DOUBLE) / 10 AS avg_daily_revenue,
       CAST(coalesce(total_revenue, 0) AS DOUBLE) / nullif(spend, 0) AS payback_ratio
FROM report_lines LEFT JOIN sums USING (line_no)
