CAST(CAST($1 AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(28, 8))
