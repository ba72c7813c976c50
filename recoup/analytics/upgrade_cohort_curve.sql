-- uses: post_upgrade_deals
WITH cohorts AS (
    SELECT {month_of(upgrade_date)} AS cohort_month, count(*) AS cohort_size
    FROM upgrade_backfill
    WHERE upgrade_date BETWEEN DATE '2018-01-01' AND DATE '2019-03-10'
    GROUP BY cohort_month
), grid AS (
    SELECT *, unnest(generate_series(date_diff('month', cohort_month, DATE '2019-03-01'))) AS step
    FROM cohorts
)
SELECT cohort_month, CAST(step AS INTEGER) AS months_since, cohort_size,
       count(row_no) AS deal_count, count(DISTINCT account_id) AS earning_accounts,
       {sum_money(amount)} AS revenue,
       CAST(sum({sum_money(amount)}) OVER (PARTITION BY cohort_month ORDER BY step) AS DOUBLE)
           / cohort_size AS cumulative_per_account
FROM grid
LEFT JOIN post_upgrade_deals
    ON {month_of(upgrade_date)} = cohort_month AND date_diff('month', upgrade_date, date) = step
GROUP BY cohort_month, step, cohort_size
