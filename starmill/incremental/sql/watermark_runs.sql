-- uses: sales
SELECT run_no, count(order_id) - lag(count(order_id), 1, 0) OVER (ORDER BY run_no) AS n_added,
       count(order_id) AS lignes_fait, sum(montant_total)::DECIMAL(18, 2) AS ca_total,
       max(purchased_at) AS watermark
FROM (VALUES (1, 20170701), (2, 20180101), (3, 99991231), (4, 99991231)) AS runs(run_no, horizon)
LEFT JOIN sales ON date_key < horizon GROUP BY run_no
