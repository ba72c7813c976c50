-- uses: upgrade_notices
SELECT account_id, upgraded_at, notice_id, origin_id,
       count(*) OVER (PARTITION BY account_id) AS notice_count
FROM upgrade_notices
WHERE account_id <> ''
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY upgraded_at NULLS LAST, notice_id) = 1
