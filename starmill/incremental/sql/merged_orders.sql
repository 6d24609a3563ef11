-- uses: orders_after_batch
SELECT * EXCLUDE (batch_no) FROM orders_after_batch WHERE batch_no = 3
