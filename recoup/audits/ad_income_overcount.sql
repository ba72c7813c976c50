-- uses: ad_revenue_with_history, ad_slot_upsert
WITH current_days AS (
    SELECT origin_id, date, if(count(income) = 2, sum(income), 0) AS current_income
    FROM ad_slot_upsert
    WHERE pos_type IN (1, 4)
    GROUP BY origin_id, date
), pair_days AS (
    SELECT origin_id, date, sum(bottom_income + inline_income) AS paired_income
    FROM ad_slots_side_by_side
    GROUP BY origin_id, date
), database_days AS (
    SELECT origin_id, date, {sum_money(total_income)} AS database_income,
           coalesce(any_value(paired_income), 0) AS paired,
           coalesce(any_value(current_income), 0) AS latest
    FROM ad_revenue_daily
    LEFT JOIN pair_days USING (origin_id, date)
    LEFT JOIN current_days USING (origin_id, date)
    GROUP BY origin_id, date
), archived_days AS (
    SELECT origin_id, date, {sum_money(total_income)} AS archived_income,
           coalesce(last(total_income ORDER BY row_no), 0) AS last_archived
    FROM archived_ad_rows
    WHERE file_name = (SELECT min(file_name) FROM archived_ad_rows)
    GROUP BY origin_id, date, if(origin_id IS NULL OR date IS NULL, row_no, NULL)
)
SELECT {month_of(date)} AS month,
       {sum_money(coalesce(database_income, 0) + coalesce(archived_income, 0))} AS reported,
       {sum_money(database_income - paired)} AS repeated_follower_rows,
       {sum_money(paired - latest)} AS superseded_readings,
       {sum_money(archived_income - last_archived)} AS repeated_history_rows,
       {sum_money(if(latest <> 0, last_archived, 0))} AS history_overlap,
       {sum_money(if(latest <> 0, latest, last_archived))} AS counted_once
FROM database_days FULL JOIN archived_days USING (origin_id, date)
GROUP BY month
