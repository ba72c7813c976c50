-- uses: labelled_rows
WITH matching AS (
    SELECT *, min(row_no) OVER (PARTITION BY file_name, sheet_index, label) AS first_row
    FROM labelled_rows
    WHERE contains(label, '18')
), winning AS (
    SELECT account_id
    FROM matching
    QUALIFY first_row = max(first_row) OVER (PARTITION BY file_name, sheet_index)
)
SELECT DISTINCT account_id FROM winning WHERE account_id IS NOT NULL
