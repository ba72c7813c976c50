SELECT lower(account_id) AS account_id, account_name, {cell_date(date_cell)} AS upgrade_date, row_no
FROM upgrade_supplement
