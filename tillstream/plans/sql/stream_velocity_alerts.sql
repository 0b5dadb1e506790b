WITH RECURSIVE placed AS MATERIALIZED (
    SELECT DISTINCT user_id, order_id, event_time FROM ({{decoded_orders}})
),
bursts AS MATERIALIZED (
    SELECT this.user_id, this.event_time AS alert_time, count(DISTINCT recent.order_id) AS recent_orders
    FROM placed AS this
    JOIN placed AS recent ON recent.user_id = this.user_id
        AND recent.event_time > this.event_time - INTERVAL 60 SECOND
        AND recent.event_time <= this.event_time
    GROUP BY ALL
    HAVING recent_orders >= 5
),
alerts AS (
    SELECT user_id, min(alert_time) AS alert_time FROM bursts GROUP BY user_id
    UNION ALL
    SELECT user_id, min(bursts.alert_time)
    FROM alerts JOIN bursts USING (user_id)
    WHERE bursts.alert_time >= alerts.alert_time + INTERVAL 10 MINUTE
    GROUP BY user_id
)
FROM alerts JOIN bursts USING (user_id, alert_time)
