SELECT lower(alias) AS account_id, nick_name AS account_name, update_time AS upgraded_at,
       notice_id, originid AS origin_id
FROM notifications JOIN accounts USING (originid)
WHERE title = '帐号成功转为服务号的通知'
