-- uses: upgrade_dates, supplement_records
SELECT account_id, account_name, CAST(upgraded_at AS DATE) AS upgrade_date, 'notice' AS source
FROM upgrade_dates
UNION ALL
SELECT account_id, account_name, upgrade_date, 'supplement'
FROM supplement_records JOIN cohort_roster USING (account_id)
WHERE account_id NOT IN (SELECT account_id FROM upgrade_dates)
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY upgrade_date NULLS LAST, row_no) = 1
