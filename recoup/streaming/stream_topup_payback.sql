-- uses: payback_report
SELECT * FROM payback_report WHERE line_no IN (1, 2, 3, 8)
