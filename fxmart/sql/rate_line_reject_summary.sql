file_rows AS (
  SELECT file_name, line, CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})(/[^/]*|[.][^/.]*)$', 1) AS DATE) AS day
  FROM rate_lines GROUP BY 1, 2),
file_classified AS (
  SELECT f.file_name,
    coalesce(p.parse_rule,
      CASE
        WHEN p.date_update IS NULL OR p.currency_code IS NULL OR p.currency_code_with IS NULL OR p.currency_with_div IS NULL THEN 'null'
        WHEN NOT (round(p.currency_with_div, 2) > -10 AND round(p.currency_with_div, 2) < 10) THEN 'range'
        WHEN CAST(p.date_update AS DATE) <> f.day THEN 'day'
      END) AS rule
  FROM file_rows f JOIN (SELECT DISTINCT ON (file_name, line) * FROM rate_lines_exact) p
    ON p.file_name = f.file_name AND p.line = f.line)
SELECT file_name, rule, CAST(count(*) AS BIGINT) AS n_lines FROM file_classified WHERE rule IS NOT NULL GROUP BY 1, 2
