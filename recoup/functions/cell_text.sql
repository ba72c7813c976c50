CASE WHEN $1.kind IS NOT NULL THEN $1.value END
