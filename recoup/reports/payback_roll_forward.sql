-- uses: labelled_rows, novel_ledger, dispatch_ledger, ad_revenue_with_history
WITH matching AS (
    SELECT *, min(row_no) OVER (PARTITION BY file_name, sheet_index, label) AS first_row
    FROM labelled_rows
    WHERE contains(label, '18')
), joinings AS (
    SELECT account_id, CAST(min(saved_at) AS DATE) AS joined_on
    FROM (
        FROM matching QUALIFY first_row = max(first_row) OVER (PARTITION BY file_name, sheet_index)
    )
    GROUP BY account_id
), readings AS (
    SELECT originid, ref_date, pos_type, income, min(loaded_at) AS loaded_at
    FROM ad_slot_daily
    GROUP BY originid, ref_date, pos_type, view_count, click_count, income
), sheet_entries AS (
    SELECT 'novel' AS line, file_name, sheet_index, row_no, date, amount FROM novel_ledger
    UNION ALL
    SELECT 'dispatch', file_name, sheet_index, row_no, date, amount FROM dispatch_ledger
), arrivals AS (
    SELECT line, CAST(saved_at AS DATE) AS run_date, date, NULL AS joined_on, amount
    FROM sheet_entries
    JOIN (SELECT DISTINCT file_name, sheet_index, row_no, saved_at FROM topup_rows)
        USING (file_name, sheet_index, row_no)
    UNION ALL
    SELECT 'ads',
           CAST(greatest(joined_on, days.loaded_at, bottom.loaded_at, inline.loaded_at) AS DATE),
           ref_date, joined_on, {from_cents(bottom.income + inline.income)}
    FROM follower_daily AS days
    JOIN accounts USING (originid)
    JOIN joinings ON lower(alias) = account_id
    JOIN (FROM readings WHERE pos_type = 1) AS bottom USING (originid, ref_date)
    JOIN (FROM readings WHERE pos_type = 4) AS inline USING (originid, ref_date)
    WHERE ref_date >= DATE '2018-09-01'
), caused AS (
    SELECT *,
           CASE
               WHEN run_date = joined_on THEN 'roster_added'
               WHEN date IS NULL THEN 'undated'
               WHEN date = run_date - 1 THEN 'on_time'
               WHEN date < run_date THEN 'late'
               ELSE 'ahead'
           END AS cause
    FROM arrivals
    WHERE amount IS NOT NULL
), days AS (
    SELECT line, run_date, sum(amount) AS arrived,
           {sum_money(if(cause = 'on_time', amount, 0))} AS on_time,
           {sum_money(if(cause = 'late', amount, 0))} AS late,
           {sum_money(if(cause = 'ahead', amount, 0))} AS ahead,
           {sum_money(if(cause = 'undated', amount, 0))} AS undated,
           {sum_money(if(cause = 'roster_added', amount, 0))} AS roster_added,
           sum(sum(amount)) OVER (PARTITION BY line ORDER BY run_date) + if(line = 'ads', (
               SELECT {sum_money(total_income)}
               FROM ad_revenue_with_history
               WHERE source = 'history'
           ), 0) AS total
    FROM caused
    GROUP BY line, run_date
)
SELECT line, run_date, CAST(total - arrived AS DECIMAL(28, 8)) AS opening,
       on_time, late, ahead, undated, roster_added, CAST(total AS DECIMAL(28, 8)) AS closing
FROM days
