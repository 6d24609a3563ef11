-- uses: file_audit
SELECT dataset,
       count(file_name) AS n_files,
       coalesce(sum(n_records), 0)::BIGINT AS n_records,
       coalesce(sum(n_loaded), 0)::BIGINT AS n_loaded,
       coalesce(sum(n_bad_width + n_bad_number), 0)::BIGINT AS n_rejected
FROM csv_layouts LEFT JOIN file_audit USING (dataset)
GROUP BY ALL
