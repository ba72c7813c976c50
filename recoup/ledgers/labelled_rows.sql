SELECT file_name, sheet_index, row_no, saved_at,
       label_cell.value AS label, lower(account_id) AS account_id
FROM roster_rows
WHERE contains(sheet_name, '.') AND label_cell.kind = 'text' AND label_cell.value IS NOT NULL
