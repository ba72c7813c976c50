coalesce(rtrim(rtrim(CAST(CAST($1 AS DECIMAL(28, 8)) AS VARCHAR), '0'), '.'), '')
