WITH paid AS (
    SELECT payment_method, amount, date_diff('month', DATE '2023-01-01', event_timestamp::DATE) AS n
    FROM raw_premium_events
    WHERE event_type = 'PREMIUM_PAID' AND year(event_timestamp) IN (2023, 2024)
),
series AS (
    SELECT payment_method, n, count(amount) AS payments, coalesce(sum(amount), 0) AS amount
    FROM (FROM paid UNION ALL SELECT DISTINCT payment_method, NULL, unnest(range(24)) FROM paid)
    GROUP BY ALL
)
SELECT payment_method, (DATE '2023-01-01' + to_months(ahead::INTEGER))::DATE AS forecast_month,
       greatest(regr_intercept(payments, n) + regr_slope(payments, n) * ahead, 0) AS forecast_payments,
       greatest(regr_intercept(amount, n) + regr_slope(amount, n) * ahead, 0) AS forecast_amount
FROM (SELECT *, unnest(range(24, 30)) AS ahead FROM series)
GROUP BY payment_method, ahead
