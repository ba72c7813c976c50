-- uses: deal_ledger
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS size
    FROM (SELECT DISTINCT file_name, account_id, date, amount FROM deal_ledger)
    WHERE account_id IS NOT NULL AND date IS NOT NULL AND amount IS NOT NULL
)
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared_lines,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM lines AS a JOIN lines AS b USING (account_id, date, amount)
WHERE a.file_name < b.file_name
GROUP BY a.file_name, b.file_name, a.size, b.size
HAVING count(*) >= 0.8 * (a.size + b.size - count(*))
