-- uses: novel_ledger, dispatch_ledger
SELECT 'novel' AS line, date, amount FROM novel_ledger
UNION ALL SELECT 'novel_batch_1', date, amount FROM novel_ledger WHERE contains(source_tag, '一')
UNION ALL SELECT 'novel_batch_2', date, amount FROM novel_ledger WHERE contains(source_tag, '二')
UNION ALL SELECT 'dispatch', date, amount FROM dispatch_ledger
