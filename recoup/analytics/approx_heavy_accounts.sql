-- uses: deal_ledger
SELECT account_id, count(*) AS approx_lines, CAST(sum(count(*)) OVER () AS BIGINT) AS total_lines
FROM deal_ledger
WHERE account_id IS NOT NULL
GROUP BY account_id
QUALIFY approx_lines > 0.002 * total_lines
