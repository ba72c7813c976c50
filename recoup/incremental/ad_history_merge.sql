-- uses: archived_ad_rows, ad_slot_upsert
WITH archived AS (
    SELECT origin_id, date, total_income AS history_income, true AS in_archive
    FROM archived_ad_rows
    WHERE origin_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY origin_id, date ORDER BY file_name, row_no DESC) = 1
), loaded AS (
    SELECT origin_id, date, {sum_money(income)} AS database_income
    FROM ad_slot_upsert
    WHERE pos_type IN (1, 4)
    GROUP BY origin_id, date
)
SELECT origin_id, date,
       CASE WHEN database_income IS NULL THEN 'history' WHEN in_archive THEN 'both' ELSE 'database'
       END AS source,
       history_income, database_income, coalesce(database_income, history_income) AS income
FROM archived FULL JOIN loaded USING (origin_id, date)
