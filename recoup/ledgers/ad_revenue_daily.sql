-- uses: account_ad_rows, cohort_roster
SELECT * EXCLUDE (account_id)
FROM account_ad_rows
WHERE account_id IN (SELECT account_id FROM cohort_roster)
