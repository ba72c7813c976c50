CASE
    WHEN $1.kind = 'number' AND trunc(TRY_CAST($1.value AS DOUBLE)) BETWEEN -693593 AND 2958465
        AND regexp_full_match($1.value, '[0-9.eE+-]+')
        THEN DATE '1899-12-30' + TRY_CAST(trunc(TRY_CAST($1.value AS DOUBLE)) AS INTEGER)
    WHEN $1.kind = 'datetime' AND $1.value >= '0001'
        AND strftime(try_strptime($1.value, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = $1.value
        THEN CAST(try_strptime($1.value, '%Y-%m-%d %H:%M:%S') AS DATE)
END
