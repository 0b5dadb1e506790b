lambda money: '$' || CASE
    WHEN isfinite(money) THEN format('{:,.2f}', money::VARCHAR::DECIMAL(38, 2)::DOUBLE)
    WHEN isinf(money) THEN money::VARCHAR
    ELSE 'nan'
END
