-- uses: novel_ledger
WITH days AS (
    SELECT account_id, date, CAST(sum(amount) AS DOUBLE) AS total,
           date - min(date) OVER (PARTITION BY account_id) AS t
    FROM novel_ledger
    WHERE account_id IS NOT NULL AND date BETWEEN DATE '2018-01-01' AND DATE '2019-03-10'
    GROUP BY account_id, date
    HAVING sum(amount) > 0
), fits AS (
    SELECT account_id, count(*) AS day_count, min(date) AS first_day, max(date) AS last_day,
           regr_intercept(ln(total), t) AS a, regr_slope(ln(total), t) AS b, max(t) AS last_t
    FROM days
    GROUP BY account_id
    HAVING day_count >= 14
)
SELECT account_id, day_count, first_day, last_day, exp(a) AS start_level, exp(b) AS daily_factor,
       list_sum([least(exp(a + b * (last_t + k)), exp(a + b * last_t)) FOR k IN range(1, 91)])
           AS next_90_days
FROM fits
