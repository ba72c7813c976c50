-- uses: account_revenue_by_month
WITH ranked AS (
    SELECT month,
           CAST(row_number() OVER (PARTITION BY month ORDER BY total_revenue DESC, account_id)
               AS INTEGER) AS place,
           account_id, total_revenue,
           CAST(total_revenue AS DOUBLE) / nullif(sum(total_revenue) OVER (PARTITION BY month), 0)
               AS share
    FROM account_revenue_by_month
)
SELECT this.*, earlier.place AS previous_place
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.account_id = this.account_id AND earlier.month = this.month - INTERVAL 1 MONTH
WHERE this.place <= 10
