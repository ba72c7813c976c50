-- uses: upgrade_backfill, deal_ledger, ad_slot_upsert, follower_upsert
WITH figures AS (
    SELECT account_id, date, amount AS deals FROM deal_ledger
    UNION ALL BY NAME
    SELECT lower(alias) AS account_id, date, income AS ads
    FROM ad_slot_upsert JOIN accounts ON originid = origin_id
    WHERE pos_type IN (1, 4)
    UNION ALL BY NAME
    SELECT lower(alias) AS account_id, date, new_followers - lost_followers AS growth
    FROM follower_upsert JOIN accounts ON originid = origin_id
), placed AS (
    SELECT *, date - upgrade_date BETWEEN -30 AND -1 AS early,
           date - upgrade_date BETWEEN 0 AND 29 AS late
    FROM upgrade_backfill LEFT JOIN figures USING (account_id)
    WHERE upgrade_date <= DATE '2019-02-09'
)
SELECT account_id, upgrade_date,
       {sum_money(if(early, deals, 0))} AS deals_before,
       {sum_money(if(late, deals, 0))} AS deals_after,
       {sum_money(if(early, ads, 0))} AS ads_before,
       {sum_money(if(late, ads, 0))} AS ads_after,
       {sum_counts(if(early, growth, 0))} AS growth_before,
       {sum_counts(if(late, growth, 0))} AS growth_after
FROM placed
GROUP BY account_id, upgrade_date
