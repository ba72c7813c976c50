-- uses: novel_ledger
SELECT account_id, date, amount, count(*) AS line_count,
       count(DISTINCT (file_name, sheet_index)) AS sheet_count,
       CAST(amount * (count(*) - 1) AS DECIMAL(28, 8)) AS excess_amount
FROM novel_ledger
WHERE account_id IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL
GROUP BY account_id, date, amount
HAVING count(*) > 1
