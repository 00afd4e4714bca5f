WITH lines AS (
  SELECT export_id, company, uploaded_at,
         unnest(string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')) AS line,
         generate_subscripts(string_split_regex(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'), 1) AS line_no
  FROM patch_exports
), fields AS (
  SELECT export_id, company, uploaded_at, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS f
  FROM lines WHERE line_no > 1 AND line <> ''
), export_rows AS (
  SELECT export_id, company, uploaded_at,
         CASE WHEN f[1] IS NULL THEN NULL WHEN regexp_matches(f[1], '(?s)^".*"$') THEN replace(regexp_extract(f[1], '(?s)^"(.*)"$', 1), '""', '"') WHEN f[1] = '' THEN NULL ELSE f[1] END AS date_text,
         CASE WHEN f[2] IS NULL THEN NULL WHEN regexp_matches(f[2], '(?s)^".*"$') THEN replace(regexp_extract(f[2], '(?s)^"(.*)"$', 1), '""', '"') WHEN f[2] = '' THEN NULL ELSE f[2] END AS day,
         CASE WHEN f[3] IS NULL THEN NULL WHEN regexp_matches(f[3], '(?s)^".*"$') THEN replace(regexp_extract(f[3], '(?s)^"(.*)"$', 1), '""', '"') WHEN f[3] = '' THEN NULL ELSE f[3] END AS time_text,
         CASE WHEN f[4] IS NULL THEN NULL WHEN regexp_matches(f[4], '(?s)^".*"$') THEN replace(regexp_extract(f[4], '(?s)^"(.*)"$', 1), '""', '"') WHEN f[4] = '' THEN NULL ELSE f[4] END AS title,
         CASE WHEN f[6] IS NULL THEN NULL WHEN regexp_matches(f[6], '(?s)^".*"$') THEN replace(regexp_extract(f[6], '(?s)^"(.*)"$', 1), '""', '"') WHEN f[6] = '' THEN NULL ELSE f[6] END AS link,
         CASE WHEN f[5] IS NULL THEN NULL WHEN regexp_matches(f[5], '(?s)^".*"$') THEN replace(regexp_extract(f[5], '(?s)^"(.*)"$', 1), '""', '"') WHEN f[5] = '' THEN NULL ELSE f[5] END AS build_text
  FROM fields
)
SELECT export_id, company, uploaded_at, date_text, day, time_text, title, build_text, link FROM export_rows
