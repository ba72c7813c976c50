-- uses: ad_slot_upsert, cohort_roster
WITH classified AS (
    SELECT {month_of(date)} AS month, income,
           CASE WHEN pos_type NOT IN (1, 4) THEN 'other_slot'
                WHEN accounts.originid IS NULL THEN 'unknown_account'
                WHEN account_id IS NULL THEN 'not_in_roster'
                WHEN date < DATE '2018-09-01' THEN 'before_start'
                WHEN NOT EXISTS (
                    FROM follower_daily AS feed WHERE feed.originid = origin_id AND ref_date = date
                ) THEN 'no_follower_row'
                WHEN count(income) FILTER (pos_type IN (1, 4))
                    OVER (PARTITION BY origin_id, date) < 2 THEN 'one_sided'
                ELSE 'reported'
           END AS cause
    FROM ad_slot_upsert
    LEFT JOIN accounts ON accounts.originid = origin_id
    LEFT JOIN cohort_roster ON account_id = lower(alias)
)
SELECT month, cause, count(*) AS row_count, {sum_money(classified.income)} AS income,
       CAST({sum_money(classified.income)} AS DOUBLE)
           / nullif(sum(sum(classified.income)) OVER (PARTITION BY month), 0) AS share
FROM classified
GROUP BY month, cause
