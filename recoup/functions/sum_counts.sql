CAST(coalesce(sum($1), 0) AS BIGINT)
