-- uses: labelled_rows
WITH observed AS (
    SELECT account_id, saved_at, label
    FROM labelled_rows
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, saved_at ORDER BY file_name DESC, sheet_index DESC, row_no DESC
    ) = 1
), changes AS (
    FROM observed
    QUALIFY label IS DISTINCT FROM lag(label) OVER (PARTITION BY account_id ORDER BY saved_at)
)
SELECT account_id, CAST(row_number() OVER in_order AS INTEGER) AS version, label,
       saved_at AS valid_from, lead(saved_at) OVER in_order AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY account_id ORDER BY saved_at)
