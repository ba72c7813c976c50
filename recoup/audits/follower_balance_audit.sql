-- uses: follower_upsert
SELECT today.origin_id, today.date, today.total_followers,
       eve.total_followers + today.new_followers - today.lost_followers AS expected_total,
       today.total_followers - expected_total AS difference
FROM follower_upsert AS today
JOIN follower_upsert AS eve ON eve.origin_id = today.origin_id AND eve.date = today.date - 1
WHERE difference <> 0
