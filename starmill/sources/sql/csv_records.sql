-- Every data record of the delivered files, split into fields, with the fault that rejects it.
-- uses: csv_layouts
WITH numbered AS (
    SELECT dataset, file_name, line_no,
           regexp_replace(
               CASE WHEN row_number() OVER file_order = 1 THEN ltrim(line_text, chr(65279))
                    ELSE line_text END, '\r$', '') AS line,
           coalesce(sum(len(string_split(line_text, '"')) - 1) OVER (
               file_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS starts
    FROM csv_lines
    WINDOW file_order AS (PARTITION BY dataset, file_name ORDER BY line_no)
), grouped AS (
    SELECT *, count_if(starts) OVER (PARTITION BY dataset, file_name ORDER BY line_no) AS record_no
    FROM numbered
), texts AS (
    SELECT dataset, file_name, count(*) > 1 AS multiline,
           string_agg(line, chr(10) ORDER BY line_no) AS record
    FROM grouped
    GROUP BY dataset, file_name, record_no
    HAVING record <> ''
    QUALIFY row_number() OVER (PARTITION BY dataset, file_name ORDER BY record_no) > 1
), fields AS (
    SELECT *, [
        nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
        FOR raw IN regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS f
    FROM texts
)
SELECT dataset, file_name, multiline, f,
       CASE WHEN len(f) <> width THEN 'bad_width'
            WHEN len([i FOR i IN integers IF NOT @blank(f[i]) AND @integer(f[i]) IS NULL]) > 0
              OR len([i FOR i IN amounts IF NOT @blank(f[i]) AND @amount(f[i]) IS NULL]) > 0
            THEN 'bad_number' END AS fault
FROM fields JOIN csv_layouts USING (dataset)
