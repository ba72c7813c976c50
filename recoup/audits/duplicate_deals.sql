-- uses: deal_ledger
SELECT account_id, date, amount, order_no, advertiser,
       count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       min(file_name) AS first_file, first(row_no ORDER BY file_name, row_no) AS first_row,
       CAST(amount * (count(*) - 1) AS DECIMAL(28, 8)) AS excess_amount
FROM deal_ledger
WHERE account_id IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL
GROUP BY account_id, date, amount, order_no, advertiser
HAVING count(*) > 1
