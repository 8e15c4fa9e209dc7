-- `records` holds the typed records of all event files, `audit` the verdict on each file, and `accepted`
-- the records of the sound files, numbered within their file.
split_lines AS (
    SELECT *,
           line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_lines
    WHERE line_text <> ''
),
headers AS (SELECT file_name, fields AS names FROM split_lines WHERE is_header),
texts AS (
    SELECT file_name, line_no, line_text,
           NOT list_contains(names, 'event_time') AS no_time_column,
           len(fields) > len(names) AS surplus_fields,
           [CASE WHEN field NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN field END
            FOR field IN fields] AS given,
           given[list_position(names, 'event_time')] AS time_text,
           given[list_position(names, 'event_type')] AS event_type,
           [given[list_position(names, id)] FOR id IN ['product_id', 'category_id', 'user_id']] AS id_texts,
           given[list_position(names, 'category_code')] AS category_code,
           given[list_position(names, 'brand')] AS brand,
           given[list_position(names, 'price')] AS price_text,
           given[list_position(names, 'user_session')] AS user_session
    FROM split_lines JOIN headers USING (file_name)
    WHERE NOT is_header
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                    time_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?( UTC|Z|[+-](0\d|1[0-7]):[0-5]\d)?')
                THEN try_cast(regexp_extract(time_text, '.{19}(\.\d{1,6})?') AS TIMESTAMP)
                     - coalesce(try_cast(ltrim(regexp_extract(time_text[20:], '[+-].*'), '+') || ':00' AS INTERVAL),
                                INTERVAL 0 HOUR)
           END AS event_time,
           [CASE WHEN regexp_full_match(id, '[+-]?\d+(\.\d*)?') THEN try_cast(split_part(id, '.', 1) AS BIGINT) END
            FOR id IN id_texts] AS ids,
           CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)') THEN price_text::DOUBLE END AS price
    FROM texts
),
records AS (
    SELECT *,
           ids[1] AS product_id,
           ids[2] AS category_id,
           ids[3] AS user_id,
           list_count(ids) < list_count(id_texts) OR (price IS NULL AND price_text IS NOT NULL) AS bad_number,
           event_time IS NULL AND time_text IS NOT NULL AS bad_time
    FROM typed
),
audit AS (
    SELECT file_name,
           count(line_no) AS records,
           coalesce(array_to_string(
               [name FOR name IN ['brand', 'category_code', 'category_id', 'event_time', 'event_type', 'price',
                                  'product_id', 'user_id', 'user_session']
                IF NOT list_contains(coalesce(names, []), name)], ','), '') AS missing_columns,
           count(*) FILTER (surplus_fields) AS surplus_records,
           count(*) FILTER (bad_number AND NOT surplus_fields) AS bad_number_records,
           count(*) FILTER (bad_time AND NOT surplus_fields) AS bad_time_records,
           list_contains(coalesce(names, []), 'event_time') AND surplus_records + bad_number_records = 0 AS accepted
    FROM (SELECT DISTINCT file_name FROM csv_lines)
    LEFT JOIN headers USING (file_name)
    LEFT JOIN records USING (file_name)
    GROUP BY file_name, names
),
accepted AS (
    SELECT *,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_no,
           count(*) OVER (PARTITION BY file_name) AS file_records
    FROM records
    WHERE file_name IN (SELECT file_name FROM audit WHERE accepted)
)
