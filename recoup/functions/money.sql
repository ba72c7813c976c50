TRY_CAST(CAST($1 AS VARCHAR) AS DECIMAL(28, 8))
