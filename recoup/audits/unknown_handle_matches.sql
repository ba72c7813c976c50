-- uses: deal_ledger
WITH known AS (
    SELECT DISTINCT lower(alias) AS word FROM accounts WHERE alias <> ''
), strangers AS (
    SELECT account_id, count(*) AS deal_count, {sum_money(amount)} AS amount,
           trim(translate(
               account_id,
               chr(12288) || array_to_string([chr(65280 + n::INT) FOR n IN range(1, 95)], ''),
               array_to_string([chr(32 + n::INT) FOR n IN range(0, 95)], '')
           ), ' ') AS cleaned
    FROM deal_ledger
    WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT word FROM known)
    GROUP BY account_id
), cuts AS (
    SELECT account_id, cleaned, unnest(range(length(cleaned) + 1)) AS kept FROM strangers
), candidates AS (
    SELECT DISTINCT account_id, word, CAST(word <> cleaned AS INTEGER) AS distance
    FROM cuts JOIN known ON left(word, kept) = left(cleaned, kept)
    WHERE substr(word, kept + 2) IN (substr(cleaned, kept + 1), substr(cleaned, kept + 2))
       OR substr(word, kept + 1) = substr(cleaned, kept + 2)
), nearest AS (
    SELECT account_id, min(word) AS suggestion, distance, count(*) AS candidate_count
    FROM candidates
    GROUP BY account_id, distance
    QUALIFY distance = min(distance) OVER (PARTITION BY account_id)
)
SELECT account_id, deal_count, amount, suggestion, distance,
       coalesce(candidate_count, 0) AS candidate_count
FROM strangers LEFT JOIN nearest USING (account_id)
