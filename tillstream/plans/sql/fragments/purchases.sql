SELECT DISTINCT user_id, product FROM bronze_orders WHERE user_id IS NOT NULL AND product IS NOT NULL
