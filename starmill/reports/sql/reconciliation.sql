-- uses: sales
SELECT count(*) AS lignes_fait, sum(montant_total)::DECIMAL(18, 2) AS ca_total FROM sales
