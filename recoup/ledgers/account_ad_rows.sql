-- uses: ad_slots_side_by_side
SELECT lower(alias) AS account_id, originid AS origin_id, nick_name AS account_name,
       ref_date AS date,
       new_user AS new_followers, cancel_user AS lost_followers, cumulate_user AS total_followers,
       slots.* EXCLUDE (origin_id, date),
       CAST(bottom_income + inline_income AS DECIMAL(28, 8)) AS total_income
FROM follower_daily
JOIN accounts USING (originid)
LEFT JOIN ad_slots_side_by_side AS slots ON slots.origin_id = originid AND slots.date = ref_date
WHERE ref_date >= DATE '2018-09-01'
