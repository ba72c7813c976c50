-- uses: daily_line_revenue, report_lines, reporting_days
SELECT lines.line, day AS date,
       {sum_money(if(daily.date = day, daily.revenue, 0))} AS revenue,
       CAST({sum_money(if(daily.date > day - 7, daily.revenue, 0))} AS DOUBLE) / 7 AS avg_7_days,
       {sum_money(if(daily.date >= date_trunc('month', day), daily.revenue, 0))} AS month_to_date,
       {sum_money(daily.revenue)} AS cumulative,
       CAST(cumulative AS DOUBLE) / nullif(spend, 0) AS payback_ratio
FROM reporting_days
JOIN report_lines AS lines ON line_no IN (1, 4, 8)
LEFT JOIN daily_line_revenue AS daily ON daily.line = lines.line AND daily.date <= day
GROUP BY lines.line, day, spend
