WITH lines AS (
    SELECT file_name, order_no, {money(amount_first)} AS stated, {money(amount_second)} AS amount
    FROM deal_rows
    WHERE sheet_index = 0 AND list_contains(headers, '金额.1') AND order_no IS NOT NULL
)
SELECT file_name, order_no, count(*) AS line_count, count(*) - count(amount) AS blank_lines,
       max(stated) AS stated_total, {sum_money(amount)} AS line_sum,
       CAST(stated_total - line_sum AS DECIMAL(28, 8)) AS difference,
       CASE WHEN stated_total IS NULL THEN 'no_total'
            WHEN count(DISTINCT stated) > 1 THEN 'totals_differ'
            WHEN difference <> 0 THEN 'sum_differs'
       END AS problem
FROM lines
GROUP BY file_name, order_no
HAVING problem IS NOT NULL
