-- uses: novel_ledger
SELECT segment,
       count(source_tag) AS row_count,
       count(DISTINCT source_tag) AS tag_count,
       {sum_money(amount)} AS total_revenue,
       {sum_money(if(date = DATE '2019-03-10', amount, 0))} AS day_revenue,
       {sum_money(if(month(date) = 3, amount, 0))} AS month_revenue
FROM (
    VALUES ('both', true, true), ('first_only', true, false),
           ('second_only', false, true), ('neither', false, false)
) AS segments(segment, in_first, in_second)
LEFT JOIN novel_ledger
    ON contains(source_tag, '一') = in_first AND contains(source_tag, '二') = in_second
GROUP BY segment
