-- uses: stream_quality_report
SELECT DATE '2024-08-01' AS curr_date, * FROM stream_quality_report WHERE ord_date < curr_date
