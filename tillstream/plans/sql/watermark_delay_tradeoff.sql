SELECT
    delay_seconds,
    count(window_end) AS lost_orders,
    {{finite_revenue}} AS lost_revenue,
    count(DISTINCT (window_end, category)) FILTER (window_end IS NOT NULL) AS affected_windows,
    count(window_end) / (SELECT nullif(count(event_time), 0) FROM bronze_orders) AS lost_share
FROM unnest([0, 30, 60, 120, 300, 600, 1800, 3600]) AS delays (delay_seconds)
LEFT JOIN ({{orders_with_horizon}}) ON epoch_us(horizon) - epoch_us(window_end) >= delay_seconds * 1000000::BIGINT
GROUP BY delay_seconds
