-- uses: deal_ledger
WITH RECURSIVE sightings AS (
    SELECT lower(alias) AS account_id, nick_name AS name FROM accounts WHERE alias <> ''
    UNION SELECT account_id, account_name FROM deal_ledger WHERE account_id <> ''
), links AS (
    SELECT DISTINCT a.account_id AS near, b.account_id AS far
    FROM sightings AS a JOIN sightings AS b USING (name)
    WHERE name <> ''
), reached AS (
    SELECT account_id, account_id AS other FROM sightings
    UNION SELECT account_id, far FROM reached JOIN links ON near = other
)
SELECT account_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY account_id
