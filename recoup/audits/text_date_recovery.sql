-- uses: deal_ledger, upgrade_backfill
WITH typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(date_text, ' '), '\d\d\d\d\D\d\d?\D\d\d?日?')
                 AND NOT starts_with(trim(date_text, ' '), '0000')
               THEN CAST(try_strptime(
                   trim(date_text, ' '), ['%Y-%m-%d', '%Y/%m/%d', '%Y.%m.%d', '%Y年%m月%d日']
               ) AS DATE)
           END AS recovered_date
    FROM deal_ledger
    WHERE date_text IS NOT NULL
)
SELECT file_name, row_no, account_id, date_text, amount, recovered_date,
       coalesce(recovered_date BETWEEN upgrade_date AND DATE '2019-03-10', false) AS would_count
FROM typed LEFT JOIN upgrade_backfill USING (account_id)
