-- uses: b2c_fact
WITH active AS (
    SELECT DISTINCT provider_key, date_trunc('month', order_date)::DATE AS activity_month
    FROM b2c_fact
    WHERE provider_key IS NOT NULL
), sellers AS (
    SELECT min(activity_month) AS cohort_month, list(activity_month) AS months FROM active GROUP BY provider_key
)
SELECT
    cohort_month,
    activity_month,
    date_diff('month', cohort_month, activity_month)::INTEGER AS months_since,
    count(*) AS cohort_size,
    count(*) FILTER (list_contains(months, activity_month)) AS active_sellers,
    active_sellers / cohort_size AS retention
FROM sellers
JOIN (SELECT DISTINCT activity_month FROM active) ON activity_month >= cohort_month
GROUP BY cohort_month, activity_month
