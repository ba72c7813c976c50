-- uses: reconciled_deal_report, payback_report
WITH published AS (
    SELECT dataset, amount,
           [
               coalesce(account_name, ''),
               coalesce(account_id, ''),
               coalesce(strftime(date, '%Y/%m/%d'), '')
           ] AS fields
    FROM reconciled_deal_report
    WHERE published
), headers (dataset, fields) AS (
    VALUES ('账号升级', ['账号', 'ID', '日期']),
           ('商务收入', ['账号', 'ID', '日期', '金额']),
           ('payback', ['', '支出', '总收入', '日收入', '本月收入', '平均日收入', '回本率'])
)
SELECT dataset, true AS is_header, fields
FROM headers
WHERE dataset = 'payback'
   OR NOT EXISTS (FROM cohort_roster ANTI JOIN upgrade_backfill USING (account_id))
UNION ALL
SELECT '账号升级', false, fields FROM published WHERE dataset = 'upgrades'
UNION ALL
SELECT '商务收入', false, list_append(fields, {plain_money(amount)})
FROM published
WHERE dataset = 'deals'
UNION ALL
SELECT 'payback', false, [
    [
        '投放小说', '其中：投放小说第一批', '投放小说第二批', '投放老年号', '投放未运营', '投放合计',
        NULL, '暖风派单', '合计'
    ][line_no],
    {plain_money(spend)},
    {plain_money(total_revenue)},
    {plain_money(day_revenue)},
    {plain_money(month_revenue)},
    {plain_money(round(month_revenue * 0.1, 8))},
    coalesce(CAST(round(CAST(payback_ratio AS DECIMAL(38, 10)), 2) AS VARCHAR), '')
]
FROM payback_report
