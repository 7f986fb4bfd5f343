rate_line_rows AS (
  SELECT CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})(/[^/]*|[.][^/.]*)$', 1) AS DATE) AS day, line, min(file_name) AS file_name
  FROM rate_lines GROUP BY 1, 2),
rate_line_ok AS (
  SELECT p.date_update, p.currency_code, p.currency_code_with, p.currency_with_div, r.day
  FROM rate_line_rows r JOIN (SELECT DISTINCT ON (file_name, line) * FROM rate_lines_exact) p
    ON p.file_name = r.file_name AND p.line = r.line
  WHERE p.ok AND p.date_update IS NOT NULL AND p.currency_code IS NOT NULL AND p.currency_code_with IS NOT NULL
    AND p.currency_with_div IS NOT NULL AND round(p.currency_with_div, 2) > -10 AND round(p.currency_with_div, 2) < 10
    AND CAST(p.date_update AS DATE) = r.day),
rate_line_conflicts AS (
  SELECT day FROM rate_line_ok GROUP BY date_update, currency_code, currency_code_with, day HAVING count(*) > 1)
SELECT date_update, currency_code, currency_code_with, CAST(round(currency_with_div, 2) AS DECIMAL(3,2)) AS currency_with_div
FROM rate_line_ok WHERE day = DATE '2022-10-05' AND NOT EXISTS (SELECT 1 FROM rate_line_conflicts WHERE day = DATE '2022-10-05')
