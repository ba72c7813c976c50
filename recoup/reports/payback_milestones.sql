-- uses: daily_line_revenue, report_lines
WITH running AS (
    SELECT line, date, revenue, sum(revenue) OVER (PARTITION BY line ORDER BY date) AS cumulative
    FROM daily_line_revenue
    WHERE date <= DATE '2019-03-10'
), targets AS (
    SELECT line, target_percent,
           CAST(round(spend * target_percent * 0.01, 8) AS DECIMAL(28, 8)) AS target
    FROM (SELECT line, spend, unnest([25, 50, 75, 100]) AS target_percent FROM report_lines)
    WHERE line IN ('novel', 'ads', 'dispatch')
), progress AS (
    SELECT line, target_percent, target,
           min(date) FILTER (cumulative >= target AND target > 0) AS reached_on,
           {sum_money(revenue)} AS earned,
           CAST({sum_money(if(date >= DATE '2019-03-01', revenue, 0))} AS DOUBLE) / 10 AS pace
    FROM targets LEFT JOIN running USING (line)
    GROUP BY line, target_percent, target
)
SELECT line, target_percent, target, reached_on,
       CASE WHEN reached_on IS NOT NULL THEN 0
            WHEN target > 0 AND pace > 0 THEN (target - earned) / pace
       END AS days_left
FROM progress
