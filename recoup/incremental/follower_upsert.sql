SELECT originid AS origin_id, ref_date AS date, cumulate_user AS total_followers,
       new_user AS new_followers, cancel_user AS lost_followers,
       min(loaded_at) OVER account_day AS first_loaded_at,
       max(loaded_at) OVER account_day AS last_loaded_at,
       count(DISTINCT (cumulate_user, new_user, cancel_user)) OVER account_day > 1 AS corrected
FROM follower_daily
WINDOW account_day AS (PARTITION BY originid, ref_date)
QUALIFY row_number() OVER (
    PARTITION BY originid, ref_date
    ORDER BY loaded_at DESC, cumulate_user DESC NULLS LAST,
             new_user DESC NULLS LAST, cancel_user DESC NULLS LAST
) = 1
