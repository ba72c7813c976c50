-- uses: deal_ledger
SELECT account_id, placement, count(*) AS deal_count, min(amount) AS min_amount,
       quantile_cont(CAST(amount AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(amount AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(amount AS DOUBLE), 0.75) AS p75,
       max(amount) AS max_amount,
       last(amount ORDER BY date, amount) FILTER (date <= DATE '2019-03-10') AS latest_amount
FROM deal_ledger
WHERE account_id IS NOT NULL AND amount > 0
GROUP BY account_id, placement
