SELECT file_name, row_no, originid AS origin_id, nick_name AS account_name,
       {cell_date(date_cell)} AS date,
       new_followers, lost_followers, total_followers,
       bottom_views, bottom_clicks, {money(bottom_income)} AS bottom_income,
       inline_views, inline_clicks, {money(inline_income)} AS inline_income,
       {money(total_income)} AS total_income
FROM ad_history
WHERE contains(file_name, '流量')
