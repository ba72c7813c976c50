WITH sheets AS (
    SELECT *, list_filter(headers, lambda header: contains(header, '充值'))[1] AS amount_header
    FROM topup_rows
    WHERE contains(file_name, '回本')
      AND (contains(sheet_name, '充值') OR contains(sheet_name, '绑定平台服务号'))
)
SELECT file_name, sheet_index, row_no,
       {cell_date(cells[list_position(headers, '日期')])} AS date,
       {cell_text(cells[list_position(headers, '昵称')])} AS account_name,
       lower({cell_text(cells[list_position(headers, 'ID')])}) AS account_id,
       {cell_amount(cells[list_position(headers, amount_header)])} AS amount,
       file_name || sheet_name AS source_tag
FROM sheets
WHERE amount_header IS NOT NULL
