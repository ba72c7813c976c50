-- uses: upgrade_dates, supplement_records, deal_ledger
SELECT roster.account_id,
       if(EXISTS (FROM accounts WHERE lower(alias) = roster.account_id), 'no_notice', 'no_account')
           AS reason,
       EXISTS (FROM supplement_records WHERE account_id = roster.account_id) AS in_supplement,
       count(row_no) AS deal_count, {sum_money(amount)} AS deal_amount
FROM cohort_roster AS roster LEFT JOIN deal_ledger ON deal_ledger.account_id = roster.account_id
WHERE roster.account_id NOT IN (SELECT account_id FROM upgrade_dates)
GROUP BY roster.account_id
