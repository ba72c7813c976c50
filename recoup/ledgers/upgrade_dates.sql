-- uses: upgrade_notices, cohort_roster
SELECT account_id, account_name, upgraded_at
FROM upgrade_notices JOIN cohort_roster USING (account_id)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY upgraded_at NULLS LAST, notice_id) = 1
