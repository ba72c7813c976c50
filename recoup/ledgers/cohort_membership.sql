-- uses: labelled_rows, cohort_roster
SELECT cohort, account_id,
       count(DISTINCT (file_name, sheet_index)) AS sheet_count,
       count(DISTINCT label) AS label_count,
       account_id IN (SELECT account_id FROM cohort_roster) AS in_roster
FROM labelled_rows
JOIN (VALUES ('17'), ('18')) AS cohorts(cohort) ON contains(label, cohort)
WHERE account_id IS NOT NULL
GROUP BY cohort, account_id
