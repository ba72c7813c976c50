-- uses: novel_ledger
WITH stated AS (
    SELECT file_name, sheet_index, row_no, account_id, amount,
           {cell_amount(cells[list_position(headers, '累计充值')])} AS stated_total
    FROM novel_ledger JOIN topup_rows USING (file_name, sheet_index, row_no)
    WHERE account_id IS NOT NULL
      AND list_contains(headers, '累计充值')
      AND list_filter(headers, lambda header: contains(header, '充值'))[1] <> '累计充值'
)
SELECT *,
       CAST(amount + lag(stated_total) OVER (
           PARTITION BY file_name, sheet_index, account_id ORDER BY row_no
       ) AS DECIMAL(28, 8)) AS expected_total,
       CAST(stated_total - expected_total AS DECIMAL(28, 8)) AS difference
FROM stated
QUALIFY difference <> 0
