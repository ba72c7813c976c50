-- uses: upgrade_backfill
WITH records AS (
    SELECT 'notices' AS stage, account_id FROM upgrade_dates
    UNION ALL SELECT 'appended', account_id FROM upgrade_dates
    UNION ALL SELECT 'appended', account_id FROM supplement_records
    UNION ALL SELECT 'backfilled', account_id FROM upgrade_backfill
), per_handle AS (
    SELECT stage, account_id, count(*) AS copies,
           account_id IN (SELECT account_id FROM cohort_roster) AS in_roster
    FROM records
    GROUP BY stage, account_id
), counts AS (
    SELECT stage,
           (SELECT count(*) FROM cohort_roster) AS roster_size,
           CAST(coalesce(sum(copies), 0) AS BIGINT) AS record_count,
           count(account_id) FILTER (in_roster) AS matched_keys,
           count(account_id) FILTER (NOT in_roster) AS extra_keys,
           count(account_id) FILTER (copies > 1) AS duplicate_keys
    FROM (VALUES ('notices'), ('appended'), ('backfilled')) AS stages(stage)
    LEFT JOIN per_handle USING (stage)
    GROUP BY stage
)
SELECT stage, roster_size, record_count,
       CASE sign(record_count - roster_size) WHEN -1 THEN 'short' WHEN 1 THEN 'excess' ELSE 'equal'
       END AS status,
       roster_size - matched_keys AS missing_keys, extra_keys, duplicate_keys,
       missing_keys + extra_keys + duplicate_keys = 0 AS reconciled
FROM counts
