CAST(coalesce(sum($1), 0) AS DECIMAL(28, 8))
