-- uses: b2c_fact
-- The four periods of the growth reports as of every order day.
WITH days AS (
    SELECT DISTINCT
        order_date AS as_of,
        date_trunc('month', order_date)::DATE AS this_month,
        date_trunc('month', this_month - 1)::DATE AS last_month,
        date_trunc('week', order_date)::DATE AS monday
    FROM b2c_fact
), periods AS (
    SELECT as_of, 'current_mtd' AS period, this_month AS first_day, as_of AS last_day FROM days
    UNION ALL
    SELECT as_of, 'prev_mtd', last_month, last_month + (day(as_of) - 1)::INTEGER FROM days
    UNION ALL
    SELECT as_of, 'current_wtd', monday, as_of FROM days
    UNION ALL
    SELECT as_of, 'prev_wtd', monday - 7, as_of - 7 FROM days
)
SELECT
    *,
    as_of = max(as_of) OVER () AS is_latest,
    strftime(first_day, '%b %d, %Y') || ' to ' || strftime(last_day, '%b %d, %Y') AS label
FROM periods
