-- uses: calendar_days, timed_orders
SELECT *, (SELECT count(*) FROM timed_orders WHERE purchased_at::DATE = full_date) AS n_orders
FROM calendar_days
