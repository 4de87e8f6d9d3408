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
firsts AS (SELECT source_file, source_line, k, arg_min(v, i) AS v FROM kv GROUP BY ALL)
SELECT l.source_file, l.source_line, l.person_id,
       (SELECT v FROM firsts f WHERE f.source_file = l.source_file AND f.source_line = l.source_line AND k = 'dept') AS dept,
       (SELECT v FROM firsts f WHERE f.source_file = l.source_file AND f.source_line = l.source_line AND k = 'loc') AS location,
       (SELECT CASE WHEN lower(v) = 'yes' THEN true WHEN lower(v) = 'no' THEN false END
          FROM firsts f WHERE f.source_file = l.source_file AND f.source_line = l.source_line AND k = 'ft') AS full_time
FROM lines l
