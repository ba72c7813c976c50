-- uses: interpreted_deal_rows
SELECT * EXCLUDE (sheet_index)
FROM interpreted_deal_rows
WHERE sheet_index = 0 AND account_name IS NOT NULL
