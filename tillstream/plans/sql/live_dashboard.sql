WITH delivered AS ({{delivered_orders}}),
peaks AS (
    SELECT delivery, max(max(event_time)) OVER (ORDER BY delivery) AS peak
    FROM ({{deliveries}}) LEFT JOIN delivered USING (delivery)
    GROUP BY delivery
),
counted AS (
    FROM delivered
    WHERE NOT EXISTS (
        FROM peaks
        WHERE peaks.delivery = delivered.delivery - 1
            AND time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 3 MINUTE <= peak
    )
),
so_far AS (
    SELECT peaks.delivery, order_id, category, status, amount
    FROM peaks LEFT JOIN delivered ON delivered.delivery <= peaks.delivery
),
figures AS (
    SELECT delivery, 'kpi' AS panel, label, value
    FROM (
        SELECT
            delivery,
            {{known_revenue}} AS total_revenue,
            count(order_id)::DOUBLE AS total_orders,
            avg(amount) FILTER (NOT isnan(amount)) AS avg_order_value,
            count(DISTINCT category)::DOUBLE AS active_categories
        FROM so_far
        GROUP BY delivery
    )
    UNPIVOT INCLUDE NULLS (value FOR label IN (total_revenue, total_orders, avg_order_value, active_categories))
    UNION ALL
    SELECT delivery, 'category', category, {{known_revenue}} FROM so_far WHERE category IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT delivery, 'status', status, count(*) FROM so_far WHERE status IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT
        delivery,
        'timeline',
        strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M'),
        coalesce(sum(total_revenue) FILTER (NOT isnan(total_revenue)), 0)
    FROM ({{minute_windows}}) JOIN peaks ON window_end + INTERVAL 2 MINUTE <= peak
    GROUP BY ALL
)
SELECT (delivery + 1)::INT AS refresh, panel, label, value FROM figures
