WITH chosen AS (
    SELECT *,
           CASE WHEN list_contains(headers, '发号日期') THEN issue_cell ELSE date_cell END AS cell,
           CASE WHEN list_contains(headers, '金额.1') THEN amount_second ELSE amount_first END AS raw
    FROM deal_rows
)
SELECT file_name, sheet_index, row_no, account_name, lower(account_id) AS account_id,
       {cell_date(cell)} AS date,
       {money(raw)} AS amount,
       CASE WHEN cell.kind = 'text' THEN cell.value END AS date_text,
       order_no, advertiser, placement
FROM chosen
