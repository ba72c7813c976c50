-- uses: post_upgrade_deals
SELECT *, (SELECT count(*) FROM cohort_roster ANTI JOIN upgrade_backfill USING (account_id)) = 0
    AS published
FROM (
    SELECT 'upgrades' AS dataset, account_name, account_id, upgrade_date AS date,
           CAST(NULL AS DECIMAL(28, 8)) AS amount
    FROM upgrade_backfill
    UNION ALL
    SELECT 'deals', account_name, account_id, date, amount FROM post_upgrade_deals
)
