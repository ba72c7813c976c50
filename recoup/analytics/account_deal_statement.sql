-- uses: post_upgrade_deals
SELECT account_id, row_number() OVER entries AS entry_no, file_name, row_no, date, amount,
       CAST(coalesce(sum(amount) OVER entries, 0) AS DECIMAL(28, 8)) AS balance,
       CAST(coalesce(sum(amount) OVER entries_of_month, 0) AS DECIMAL(28, 8)) AS month_balance,
       CAST(date - coalesce(lag(date) OVER entries, upgrade_date) AS INT) AS days_since_previous
FROM post_upgrade_deals
WINDOW entries AS (PARTITION BY account_id ORDER BY date, file_name, row_no),
       entries_of_month AS (
           PARTITION BY account_id, {month_of(date)} ORDER BY date, file_name, row_no
       )
