-- uses: interpreted_deal_rows, upgrade_backfill
SELECT file_name,
       CASE WHEN sheet_index <> 0 THEN 'other_sheet'
            WHEN raw.account_name IS NULL THEN 'no_name'
            WHEN account_id IS NULL THEN 'no_handle'
            WHEN account_id NOT IN (SELECT account_id FROM cohort_roster) THEN 'not_in_roster'
            WHEN upgrade_date IS NULL THEN 'no_upgrade_date'
            WHEN date_text IS NOT NULL THEN 'text_date'
            WHEN date IS NULL THEN 'no_date'
            WHEN date < upgrade_date THEN 'before_upgrade'
            WHEN date > DATE '2019-03-10' THEN 'after_as_of'
            ELSE 'counted'
       END AS disposition,
       count(*) AS row_count, {sum_money(amount)} AS amount
FROM interpreted_deal_rows AS raw LEFT JOIN upgrade_backfill USING (account_id)
GROUP BY ALL
