-- uses: deal_ledger
WITH latest AS (
    SELECT regexp_replace(file_name, ' 副本\.xlsx$', '.xlsx') AS ledger_name, file_name
    FROM deal_rows
    GROUP BY file_name
    QUALIFY row_number() OVER (
        PARTITION BY ledger_name ORDER BY max(saved_at) DESC, file_name DESC
    ) = 1
)
SELECT ledger_name, file_name, row_no, account_name, account_id, date, amount
FROM deal_ledger JOIN latest USING (file_name)
