-- uses: deal_ledger
WITH delays AS (
    SELECT {month_of(date)} AS month,
           CAST(date_diff('month', {month_of(date)}, {month_of(saved_at)}) AS INTEGER)
               AS months_late,
           count(*) AS deal_count, {sum_money(amount)} AS amount
    FROM deal_ledger JOIN deal_rows USING (file_name, row_no)
    WHERE sheet_index = 0 AND date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CAST(sum(amount) OVER (PARTITION BY month ORDER BY months_late) AS DOUBLE)
           / nullif(CAST(sum(amount) OVER (PARTITION BY month) AS DOUBLE), 0) AS known_share
FROM delays
