-- uses: ad_revenue_with_history
SELECT origin_id, date, {sum_money(total_income)} AS earned,
       {sum_counts(if(new_followers > 0, new_followers, 0))} AS gained
FROM ad_revenue_with_history
WHERE origin_id IS NOT NULL AND date BETWEEN DATE '2018-01-01' AND DATE '2019-03-10'
GROUP BY origin_id, date
