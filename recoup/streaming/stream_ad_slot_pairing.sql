WITH timely AS (
    SELECT originid AS origin_id, ref_date AS date, pos_type, {from_cents(income)} AS amount
    FROM ad_slot_daily
    WHERE loaded_at >= ref_date AND loaded_at < ref_date + 8
)
SELECT DISTINCT origin_id, date, bottom.amount AS bottom_income, inline.amount AS inline_income,
       CAST(bottom.amount + inline.amount AS DECIMAL(28, 8)) AS total_income
FROM timely AS bottom JOIN timely AS inline USING (origin_id, date)
WHERE bottom.pos_type = 1 AND inline.pos_type = 4
