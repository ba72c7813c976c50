WITH sourced AS (
    SELECT 'deals' AS source, file_name, sheet_index, headers,
           if(list_contains(headers, '发号日期'), '发号日期', '日期') AS for_date,
           if(list_contains(headers, '金额.1'), '金额.1', '金额') AS for_amount,
           '账号' AS for_name, 'ID' AS for_handle
    FROM deal_rows
    WHERE sheet_index = 0
    UNION ALL
    SELECT 'novel', file_name, sheet_index, headers, '日期',
           list_filter(headers, lambda header: contains(header, '充值'))[1], '昵称', 'ID'
    FROM topup_rows
    WHERE contains(file_name, '回本')
      AND (contains(sheet_name, '充值') OR contains(sheet_name, '绑定平台服务号'))
    UNION ALL
    SELECT 'dispatch', file_name, sheet_index, headers, '日期', '当天充值（分成后）', NULL, NULL
    FROM topup_rows
    WHERE contains(file_name, '派单') AND sheet_name = '明细表'
), layouts AS (
    SELECT source, headers, for_name, for_handle,
           if(list_contains(headers, for_date), for_date, NULL) AS date_header,
           if(list_contains(headers, for_amount), for_amount, NULL) AS amount_header,
           count(DISTINCT (file_name, sheet_index)) AS sheet_count, count(*) AS row_count
    FROM sourced
    GROUP BY ALL
)
SELECT source, headers, sheet_count, row_count, date_header, amount_header,
       list_filter(
           [
               if(date_header IS NULL, 'date', NULL),
               if(amount_header IS NULL, 'amount', NULL),
               if(NOT list_contains(headers, for_name), 'name', NULL),
               if(NOT list_contains(headers, for_handle), 'handle', NULL)
           ],
           lambda role: role IS NOT NULL
       ) AS missing
FROM layouts
