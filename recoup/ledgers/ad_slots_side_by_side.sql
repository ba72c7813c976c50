SELECT DISTINCT originid AS origin_id, ref_date AS date,
       bottom.view_count AS bottom_views, bottom.click_count AS bottom_clicks,
       {from_cents(bottom.income)} AS bottom_income,
       inline.view_count AS inline_views, inline.click_count AS inline_clicks,
       {from_cents(inline.income)} AS inline_income
FROM (FROM ad_slot_daily WHERE pos_type = 1) AS bottom
FULL JOIN (FROM ad_slot_daily WHERE pos_type = 4) AS inline USING (originid, ref_date)
