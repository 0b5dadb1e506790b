-- The progress log without its durations, which no statement can fix.
WITH orders AS ({{delivered_orders}}),
kept AS ({{punctual_orders}}),
windows AS (
    SELECT time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end, min(delivery) AS opened
    FROM kept
    WHERE event_time IS NOT NULL
    GROUP BY window_end, category
),
tallies AS (
    SELECT
        delivery,
        (SELECT count(*) FROM order_topic WHERE time_bucket(INTERVAL 4 HOUR, timestamp) = block) AS records,
        (SELECT count(*) FROM orders WHERE delivery = each.delivery) AS decoded,
        (SELECT count(event_time) FROM orders WHERE delivery = each.delivery) AS timed,
        (SELECT count(event_time) FROM kept WHERE delivery = each.delivery) AS counted_orders,
        (SELECT date_trunc('millisecond', max(event_time)) FROM orders WHERE delivery < each.delivery)
            - INTERVAL 2 MINUTE AS watermark
    FROM ({{deliveries}}) AS each
),
states AS (
    SELECT
        *,
        (SELECT count(*) FROM windows WHERE opened <= delivery) AS ever_opened,
        (SELECT count(*) FROM windows WHERE opened <= delivery AND window_end <= watermark) AS ever_written
    FROM tallies
)
SELECT
    delivery::INT AS delivery,
    records,
    records - decoded AS rejected_records,
    decoded - timed AS untimed_orders,
    timed - counted_orders AS late_orders,
    counted_orders,
    watermark,
    ever_written - lag(ever_written, 1, 0) OVER (ORDER BY delivery) AS written_windows,
    ever_opened - ever_written AS open_windows
FROM states
