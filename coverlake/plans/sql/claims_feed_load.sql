WITH lines AS (
    SELECT file_id, source,
           unnest(string_split(body, chr(10))) AS raw_line,
           unnest(range(1, len(string_split(body, chr(10))) + 1)) AS line_no
    FROM feed_files
),
tok AS (
    SELECT *, list_transform(regexp_extract_all(raw_line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                         THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
    FROM lines
),
parsed AS (
    SELECT *, len(fields) AS n_fields, list_bool_and(list_transform(fields, lambda f: f = '')) AS blank FROM tok
),
heads AS (
    SELECT file_id, source, fields AS header, len(fields) AS n_header,
           list_transform(fields, lambda f: regexp_replace(f, '[^\p{L}\p{Nd}_]+', '_', 'g')) AS names
    FROM parsed WHERE line_no = 1
),
expected AS (
    SELECT 'claims' AS source, ['claim_id', 'company_ein', 'service_date', 'amount', 'claim_type'] AS cols
    UNION ALL SELECT 'plans', ['company_ein', 'plan_type', 'carrier_name', 'start_date', 'end_date']
    UNION ALL SELECT 'employees', ['person_id', 'full_name', 'title', 'email', 'company_ein', 'start_date', 'notes']
),
data AS (
    SELECT p.*, h.n_header FROM parsed p JOIN heads h USING (file_id) WHERE p.line_no > 1 AND NOT p.blank
),
audit AS (
    SELECT h.file_id, h.source,
           CASE WHEN len(list_distinct(h.names)) < len(h.names) THEN 'duplicate column'
                WHEN e.cols IS NULL OR h.names <> e.cols THEN 'unexpected columns'
                WHEN coalesce(d.n, 0) = 0 THEN 'no data rows'
                WHEN d.ragged THEN 'ragged row' END AS reason,
           coalesce(d.n, 0) AS data_rows
    FROM heads h LEFT JOIN expected e USING (source)
    LEFT JOIN (SELECT file_id, count(*) AS n, bool_or(n_fields <> n_header) AS ragged FROM data GROUP BY file_id) d
        USING (file_id)
),
loaded AS (
    SELECT data.*, list_transform(data.fields, lambda f: NULLIF(f, '')) AS v
    FROM data JOIN audit USING (file_id) WHERE audit.reason IS NULL
)
SELECT file_id, CAST(line_no AS BIGINT) AS line_no,
       CASE WHEN regexp_matches(v[1], '^[+-]?[0-9]+$') THEN TRY_CAST(v[1] AS BIGINT) END AS claim_id,
       v[2] AS company_ein,
       CASE WHEN regexp_matches(v[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(v[3], '%Y-%m-%d') AS DATE) END AS service_date,
       CASE WHEN regexp_matches(v[4], '^[+-]?[0-9]+([.][0-9]{1,2})?$') THEN TRY_CAST(v[4] AS DECIMAL(18,2)) END AS amount,
       v[5] AS claim_type
FROM loaded WHERE source = 'claims'
