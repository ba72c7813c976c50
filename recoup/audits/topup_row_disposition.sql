-- uses: novel_ledger, dispatch_ledger
WITH offered AS (
    SELECT 'novel' AS line, file_name, date, amount,
           contains(sheet_name, '充值') OR contains(sheet_name, '绑定平台服务号') AS on_read_sheet,
           list_filter(headers, lambda header: contains(header, '充值'))[1] AS wanted,
           headers, cells
    FROM topup_rows LEFT JOIN novel_ledger USING (file_name, sheet_index, row_no)
    WHERE contains(file_name, '回本')
    UNION ALL
    SELECT 'dispatch', file_name, date, amount, sheet_name = '明细表', '当天充值（分成后）',
           headers, cells
    FROM topup_rows LEFT JOIN dispatch_ledger USING (file_name, sheet_index, row_no)
    WHERE contains(file_name, '派单')
), judged AS (
    SELECT *, {cell_text(cells[list_position(headers, wanted)])} AS written FROM offered
)
SELECT line, file_name,
       CASE WHEN NOT on_read_sheet THEN 'other_sheet'
            WHEN NOT coalesce(list_contains(headers, wanted), false) THEN 'no_amount_header'
            WHEN written IS NULL THEN 'blank_amount'
            WHEN judged.amount IS NULL THEN 'not_a_number'
            WHEN date IS NULL THEN 'undated'
            ELSE 'counted'
       END AS disposition,
       count(*) AS row_count, {sum_money(TRY_CAST(written AS DECIMAL(28, 8)))} AS amount
FROM judged
GROUP BY line, file_name, disposition
