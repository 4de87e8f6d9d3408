WITH lines AS (SELECT DISTINCT source_file, source_line, person_id, notes FROM employees),
pieces AS (
    SELECT source_file, source_line, person_id, p, i
    FROM lines, LATERAL (SELECT unnest(regexp_split_to_array(notes, '[;|]')) AS p, generate_subscripts(regexp_split_to_array(notes, '[;|]'), 1) AS i)
),
kv AS (
    SELECT source_file, source_line, person_id, i,
           lower(trim(regexp_extract(p, '^([^:=]*)[:=]', 1))) AS k,
           trim(regexp_extract(p, '^[^:=]*[:=](.*)$', 1)) AS v
    FROM pieces WHERE regexp_matches(p, '[:=]')
),
per_line AS (
    SELECT source_file, source_line, person_id, k, arg_min(v, i) AS v, count(*) AS n
    FROM kv GROUP BY source_file, source_line, person_id, k
),
vals AS (SELECT DISTINCT k, v FROM per_line),
ex AS (
    SELECT k, list_sort(list(v)) AS example_values
    FROM (SELECT k, v, row_number() OVER (PARTITION BY k ORDER BY v) AS r FROM vals) WHERE r <= 3
    GROUP BY k
)
SELECT s.k AS key, s.line_count, s.person_count, s.value_count, s.repeated_lines, ex.example_values
FROM (SELECT k, count(*) AS line_count, count(DISTINCT person_id) AS person_count, count(DISTINCT v) AS value_count,
             count(*) FILTER (WHERE n > 1) AS repeated_lines
      FROM per_line GROUP BY k) s
JOIN ex ON ex.k = s.k
