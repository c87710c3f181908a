-- Every record of the CSV and TSV uploads as a list of unquoted fields. The header is record 0.
WITH files AS (
    SELECT upload_id, file_name, uploaded_at, ltrim(body, chr(65279)) AS body,
           CASE lower(right(file_name, 4)) WHEN '.csv' THEN ','
                WHEN '.tsv' THEN chr(9) END AS separator
    FROM upload_files
), lines AS (
    SELECT *, list_filter(
        list_transform(regexp_extract_all(body, '(?:"[^"]*"|[^"\n])+'),
                       lambda line: rtrim(line, chr(13))),
        lambda line: line <> '') AS records
    FROM files
    WHERE separator IS NOT NULL
), numbered AS (
    SELECT upload_id, file_name, uploaded_at, separator, unnest(records) AS record,
           unnest(range(len(records))) AS record_no
    FROM lines
), split AS (
    SELECT *, list_transform(
        regexp_extract_all(separator || record,
                           separator || '((?:"[^"]*")+|[^' || separator || ']*)', 1),
        lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM numbered
    WHERE record_no > 0
)
SELECT *, CASE
    WHEN len(fields) <> 4 THEN 'bad_field_count'
    WHEN NOT regexp_full_match(fields[1], '\d{4}-\d\d-\d\d')
      OR try_cast(fields[1] AS DATE) IS NULL THEN 'bad_date'
    WHEN fields[2] = '' THEN 'bad_brand'
    WHEN NOT regexp_full_match(fields[3], '-?\d+(\.\d+)?') THEN 'bad_amount'
END AS reason
FROM split
