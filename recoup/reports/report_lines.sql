SELECT line_no, lines.line, members, {sum_money(spend)} AS spend
FROM (
    VALUES (1, 'novel', ['novel']),
           (2, 'novel_batch_1', ['novel_batch_1']),
           (3, 'novel_batch_2', ['novel_batch_2']),
           (4, 'ads', ['ads']),
           (5, 'idle', ['idle']),
           (6, 'placed_total', ['novel', 'ads', 'idle']),
           (8, 'dispatch', ['dispatch']),
           (9, 'grand_total', ['novel', 'ads', 'idle', 'dispatch'])
) AS lines(line_no, line, members)
LEFT JOIN line_spend ON list_contains(members, line_spend.line)
GROUP BY line_no, lines.line, members
