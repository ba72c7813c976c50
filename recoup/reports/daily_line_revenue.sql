-- uses: revenue_entries
SELECT line, date, count(*) AS row_count, count(*) - count(amount) AS null_amounts,
       {sum_money(amount)} AS revenue
FROM revenue_entries
WHERE line IN ('novel', 'ads', 'dispatch')
GROUP BY line, date
