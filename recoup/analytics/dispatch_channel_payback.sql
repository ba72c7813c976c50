-- uses: dispatch_ledger
WITH dispatched AS (
    SELECT extra['渠道'] AS channel, {month_of(date)} AS month, amount,
           {cell_amount(cells[list_position(headers, '成本')])} AS paid
    FROM dispatch_ledger JOIN topup_rows USING (file_name, sheet_index, row_no)
)
SELECT CASE grouping(channel, month) WHEN 0 THEN 'month' WHEN 1 THEN 'channel' ELSE 'all'
       END AS level,
       channel, month, count(*) AS order_count,
       {sum_money(amount)} AS revenue, {sum_money(paid)} AS cost,
       CAST(sum(amount) FILTER (paid IS NOT NULL) AS DOUBLE)
           / nullif(sum(paid) FILTER (amount IS NOT NULL), 0) AS payback_ratio
FROM dispatched
GROUP BY ROLLUP (channel, month)
