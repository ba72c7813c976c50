SELECT originid AS origin_id, ref_date AS date, pos_type, view_count AS views,
       click_count AS clicks, {from_cents(feed.income)} AS income, loaded_at
FROM ad_slot_daily AS feed
QUALIFY row_number() OVER (
    PARTITION BY originid, ref_date, pos_type
    ORDER BY loaded_at DESC, feed.income DESC NULLS LAST,
             view_count DESC NULLS LAST, click_count DESC NULLS LAST
) = 1
