-- uses: ad_account_days, report_lines
WITH shares AS (
    SELECT origin_id, {sum_counts(gained)} AS followers_gained, {sum_money(earned)} AS revenue,
           coalesce(sum(gained) / nullif(sum(sum(gained)) OVER (), 0), 0)
               * (SELECT CAST(spend AS DOUBLE) FROM report_lines WHERE line = 'ads')
               AS allocated_spend
    FROM ad_account_days
    GROUP BY origin_id
), running AS (
    SELECT origin_id, date, sum(earned) OVER (PARTITION BY origin_id ORDER BY date) AS cumulative
    FROM ad_account_days
)
SELECT shares.*,
       if(allocated_spend > 0, revenue / allocated_spend, NULL) AS payback_ratio,
       min(date) FILTER (allocated_spend > 0 AND cumulative >= allocated_spend) AS paid_back_on
FROM shares JOIN running USING (origin_id)
GROUP BY ALL
