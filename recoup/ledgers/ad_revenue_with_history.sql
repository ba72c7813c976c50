-- uses: ad_revenue_daily, archived_ad_rows
SELECT *, 'database' AS source FROM ad_revenue_daily
UNION ALL
SELECT * EXCLUDE (file_name, row_no), 'history'
FROM archived_ad_rows
WHERE file_name = (SELECT min(file_name) FROM archived_ad_rows)
