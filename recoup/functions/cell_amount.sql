CASE WHEN $1.kind = 'number' THEN TRY_CAST($1.value AS DECIMAL(28, 8)) END
