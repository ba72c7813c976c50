WITH details AS (
    SELECT *,
           cells[list_position(headers, '日期')] AS cell,
           list_filter(
               list_distinct(headers),
               lambda header: header NOT IN ('日期', '当天充值（分成后）')
                   AND {cell_text(cells[list_position(headers, header)])} IS NOT NULL
           ) AS others
    FROM topup_rows
    WHERE contains(file_name, '派单') AND sheet_name = '明细表'
)
SELECT file_name, sheet_index, row_no,
       {cell_date(cell)} AS date,
       CASE WHEN cell.kind = 'text' THEN cell.value END AS date_text,
       {cell_amount(cells[list_position(headers, '当天充值（分成后）')])} AS amount,
       map(
           others,
           list_transform(others, lambda header: cells[list_position(headers, header)].value)
       ) AS extra
FROM details
