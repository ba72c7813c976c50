-- uses: upgrade_backfill, deal_ledger
WITH lookalikes AS (
    SELECT lower(alias) AS account_id,
           if(title = '账号成功转为服务号的通知', 'spelling', 'added_text') AS difference,
           CAST(min(update_time) AS DATE) AS notice_date
    FROM notifications JOIN accounts USING (originid)
    WHERE regexp_matches(title, '[账帐]号成功转为服务号的通知')
      AND title <> '帐号成功转为服务号的通知' AND update_time IS NOT NULL
    GROUP BY ALL
), earlier AS (
    SELECT account_id, difference, notice_date, upgrade_date
    FROM lookalikes
    JOIN cohort_roster USING (account_id)
    LEFT JOIN upgrade_backfill USING (account_id)
    WHERE upgrade_date IS NULL OR notice_date < upgrade_date
)
SELECT earlier.*, count(row_no) AS missed_deals, {sum_money(amount)} AS missed_amount
FROM earlier
LEFT JOIN deal_ledger
    ON deal_ledger.account_id = earlier.account_id
    AND date BETWEEN notice_date AND DATE '2019-03-10'
    AND (upgrade_date IS NULL OR date < upgrade_date)
GROUP BY ALL
