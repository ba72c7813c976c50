-- uses: revenue_entries, report_lines, reporting_days
WITH daily AS (
    SELECT line_no, date, sum(amount) AS amount
    FROM report_lines JOIN revenue_entries ON list_contains(members, revenue_entries.line)
    GROUP BY line_no, date
), sums AS (
    SELECT day AS as_of, lines.line_no, line, spend,
           {sum_money(amount)} AS earned,
           {sum_money(if(date = day, amount, 0))} AS earned_that_day,
           {sum_money(if(month(date) = month(day), amount, 0))} AS earned_that_month
    FROM (
        SELECT *, unnest((SELECT list(day) FROM reporting_days)) AS day FROM report_lines
    ) AS lines
    LEFT JOIN daily ON daily.line_no = lines.line_no AND date <= day
    GROUP BY day, lines.line_no, line, spend
)
SELECT as_of, line_no, line, spend,
       if(line <> 'idle', earned, NULL) AS total_revenue,
       if(line <> 'idle', earned_that_day, NULL) AS day_revenue,
       if(line <> 'idle', earned_that_month, NULL) AS month_revenue,
       CAST(month_revenue AS DOUBLE) / day(as_of) AS avg_daily_revenue,
       CAST(earned AS DOUBLE) / nullif(spend, 0) AS payback_ratio
FROM sums
