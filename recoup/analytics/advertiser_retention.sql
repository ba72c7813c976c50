-- uses: deal_ledger
WITH booked AS (
    SELECT advertiser, date, amount,
           {month_of(min(date) OVER (PARTITION BY advertiser))} AS cohort_month
    FROM deal_ledger
    WHERE advertiser IS NOT NULL AND date BETWEEN DATE '2018-01-01' AND DATE '2019-03-10'
), cohorts AS (
    SELECT cohort_month, count(DISTINCT advertiser) AS cohort_size FROM booked GROUP BY cohort_month
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, date) AS INTEGER) AS months_since,
       count(DISTINCT advertiser) AS active_advertisers, cohort_size,
       active_advertisers / cohort_size AS retention, {sum_money(amount)} AS revenue
FROM booked JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
