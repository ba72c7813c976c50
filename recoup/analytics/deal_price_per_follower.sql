-- uses: deal_ledger, follower_upsert
WITH audience AS (
    SELECT lower(alias) AS handle, date AS followers_date, max(total_followers) AS total_followers
    FROM follower_upsert JOIN accounts ON originid = origin_id
    WHERE total_followers IS NOT NULL
    GROUP BY handle, date
)
SELECT file_name, row_no, account_id, date, amount, followers_date, total_followers,
       if(total_followers > 0, 1000 * CAST(amount AS DOUBLE) / total_followers, NULL)
           AS price_per_mille
FROM deal_ledger ASOF LEFT JOIN audience ON account_id = handle AND date >= followers_date
WHERE account_id IS NOT NULL AND date IS NOT NULL
