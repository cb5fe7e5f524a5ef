-- uses: order_payment_delay
SELECT session_id, order_time, product_id FROM order_payment_delay WHERE delay_seconds IS NULL OR delay_seconds > 1800
