-- uses: csv_records
SELECT dataset, file_name, n_lines,
       count(f) AS n_records,
       count(f) FILTER (multiline) AS n_multiline,
       count(f) FILTER (fault = 'bad_width') AS n_bad_width,
       count(f) FILTER (fault = 'bad_number') AS n_bad_number,
       count(f) FILTER (fault IS NULL) AS n_loaded
FROM (SELECT dataset, file_name, count(*) AS n_lines FROM csv_lines GROUP BY ALL)
JOIN csv_layouts USING (dataset)
LEFT JOIN csv_records USING (dataset, file_name)
GROUP BY ALL
