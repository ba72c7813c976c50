-- uses: daily_line_revenue, report_lines
WITH months AS (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, lines.line,
           {sum_money(if(list_contains(members, daily.line), revenue, 0))} AS revenue,
           sum(revenue) AS month_total
    FROM daily_line_revenue AS daily
    JOIN report_lines AS lines ON line_no IN (1, 4, 6, 8, 9)
    WHERE date IS NOT NULL
    GROUP BY month, lines.line
)
SELECT this.month, this.line, this.revenue,
       CAST(this.revenue AS DOUBLE) / nullif(this.month_total, 0) AS share,
       CAST(this.revenue - earlier.revenue AS DECIMAL(28, 8)) AS change
FROM months AS this
LEFT JOIN months AS earlier
    ON earlier.line = this.line AND earlier.month = this.month - INTERVAL 1 MONTH
