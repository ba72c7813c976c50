-- uses: upgrade_notices, supplement_records, deal_ledger
WITH claims AS (
    SELECT account_id, CAST(upgraded_at AS DATE) AS day, 'notice' AS source FROM upgrade_notices
    UNION ALL SELECT account_id, upgrade_date, 'supplement' FROM supplement_records
), conflicts AS (
    SELECT account_id, count(DISTINCT day) AS day_count,
           min(day) AS earliest_day, max(day) AS latest_day,
           if(count(DISTINCT source) = 2, 'both', min(source)) AS sources
    FROM claims
    WHERE account_id IS NOT NULL AND day IS NOT NULL
    GROUP BY account_id
    HAVING day_count > 1
)
SELECT conflicts.*, count(row_no) AS disputed_deals, {sum_money(amount)} AS disputed_amount
FROM conflicts
LEFT JOIN deal_ledger
    ON deal_ledger.account_id = conflicts.account_id AND date >= earliest_day AND date < latest_day
GROUP BY ALL
