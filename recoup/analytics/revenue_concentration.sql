-- uses: account_revenue_by_month
WITH earners AS (
    SELECT account_id, {sum_money(total_revenue)} AS revenue
    FROM account_revenue_by_month
    GROUP BY account_id
    HAVING revenue > 0
), ranked AS (
    SELECT *, row_number() OVER downwards AS place,
           CAST(sum(revenue) OVER downwards AS DECIMAL(28, 8)) AS cumulative_revenue,
           CAST(sum(revenue) OVER () AS DECIMAL(28, 8)) AS total
    FROM earners
    WINDOW downwards AS (ORDER BY revenue DESC, account_id)
)
SELECT * EXCLUDE (total), CAST(cumulative_revenue AS DOUBLE) / total AS cumulative_share,
       CASE WHEN cumulative_revenue - revenue < 0.8 * total THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * total THEN 'B'
            ELSE 'C'
       END AS tier
FROM ranked
