-- uses: csv_records, csv_layouts
WITH typed AS (
    SELECT dataset, file_name, [
        CASE WHEN list_contains(integers, i) THEN (@integer(f[i]))::VARCHAR
             WHEN list_contains(amounts, i) THEN (@amount(f[i]))::VARCHAR
             ELSE f[i] END
        FOR i IN range(1, width + 1)
    ] AS record
    FROM csv_records JOIN csv_layouts USING (dataset)
    WHERE fault IS NULL
)
SELECT dataset, file_name, first_file, count(*) AS n_records
FROM (SELECT *, min(file_name) OVER (PARTITION BY dataset, record) AS first_file FROM typed)
WHERE file_name <> first_file
GROUP BY ALL
