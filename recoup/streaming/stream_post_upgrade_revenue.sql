-- uses: post_upgrade_deals
SELECT account_id, {month_of(date)} AS month, count(*) AS deal_count,
       {sum_money(amount)} AS revenue, max(date) AS last_deal_date
FROM post_upgrade_deals
GROUP BY account_id, month
