-- uses: follower_upsert, reporting_days
WITH per_account AS (
    SELECT day, origin_id,
           max(date) FILTER (total_followers IS NOT NULL) AS known_on,
           arg_max(total_followers, date) FILTER (total_followers IS NOT NULL) AS audience,
           sum(new_followers) FILTER (date = day) AS gained,
           sum(lost_followers) FILTER (date = day) AS lost
    FROM reporting_days LEFT JOIN follower_upsert ON date BETWEEN day - 7 AND day
    GROUP BY day, origin_id
)
SELECT day AS date, count(audience) AS account_count,
       count(*) FILTER (known_on < day) AS carried_accounts,
       {sum_counts(audience)} AS total_followers,
       {sum_counts(gained)} AS new_followers, {sum_counts(lost)} AS lost_followers,
       lost_followers / nullif(total_followers, 0) AS churn_rate
FROM per_account
GROUP BY day
