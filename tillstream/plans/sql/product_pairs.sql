SELECT pairs.*, shared_buyers * everyone / (buyers_a * buyers_b) AS lift
FROM ({{shared_buyers}}) AS pairs, (SELECT count(DISTINCT user_id) AS everyone FROM ({{purchases}}))
WHERE shared_buyers >= 3 AND shared_buyers * 2000 >= everyone
