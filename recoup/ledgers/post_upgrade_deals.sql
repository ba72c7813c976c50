-- uses: deal_ledger, upgrade_backfill
SELECT file_name, row_no, deal_ledger.account_name, account_id, date, amount, upgrade_date
FROM deal_ledger JOIN upgrade_backfill USING (account_id)
WHERE date BETWEEN upgrade_date AND DATE '2019-03-10'
