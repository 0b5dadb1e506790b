SELECT count(*) AS orders FROM bronze_orders
