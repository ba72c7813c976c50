-- uses: post_upgrade_deals
WITH running AS (
    SELECT file_name, row_no, account_id, date, amount,
           CAST(sum(amount) OVER (ORDER BY account_id, date, file_name, row_no) AS DECIMAL(28, 8))
               AS cumulative_amount
    FROM post_upgrade_deals
    WHERE amount > 0
), points AS (
    SELECT unnest(generate_series(25000, CAST(ceil(max(cumulative_amount)) AS BIGINT), 50000))
        AS point
    FROM running
)
SELECT running.*, count(*) AS hits
FROM running JOIN points ON point > cumulative_amount - amount AND point <= cumulative_amount
GROUP BY ALL
