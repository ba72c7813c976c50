SELECT CAST(moment AS DATE) AS day
FROM generate_series(DATE '2018-09-01', DATE '2019-03-10', INTERVAL 1 DAY) AS days(moment)
