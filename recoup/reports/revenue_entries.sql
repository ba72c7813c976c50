-- uses: topup_entries, ad_revenue_with_history
SELECT line, date, amount FROM topup_entries
UNION ALL SELECT 'ads', date, total_income FROM ad_revenue_with_history
