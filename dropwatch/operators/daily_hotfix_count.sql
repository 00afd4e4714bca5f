WITH rows AS (
  SELECT page_id, company, url, fetched_at, unnest(regexp_extract_all(
           regexp_extract(html, '(?is)<tbody\b[^>]*\bid\s*=\s*"js-builds"[^>]*>(.*?)</tbody>', 1),
           '(?is)<tr\b[^>]*>(.*?)</tr>', 1)) AS tr
  FROM patch_pages
), cells AS (
  SELECT page_id, company, url, fetched_at, regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td>', 1) AS c
  FROM rows
), kept AS (
  SELECT *, c[4] AS tc, regexp_matches(c[4], '(?is)<a\b') AS has_a,
         regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(c[4], '(?is)<a\b[^>]*?\bhref\s*=\s*"([^"]*)"', 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS href
  FROM cells WHERE len(c) >= 7
), page_rows AS (
  SELECT page_id, company, fetched_at,
         regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(c[1], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS date_text,
         regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(c[2], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS day,
         regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(c[3], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS time_text,
         CASE WHEN has_a THEN regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(tc, '(?is)<a\b[^>]*>(.*?)</a>', 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g') ELSE regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(tc, '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g') END AS title,
         CASE WHEN NOT has_a THEN ''
              WHEN href = '' THEN href
              WHEN regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN href
              WHEN starts_with(href, '//') THEN regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*:)', 1) || href
              WHEN starts_with(href, '/') THEN regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1) || href
              ELSE regexp_replace(url, '[^/]*$', '') || href END AS link,
         regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(c[7], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g') AS build_text
  FROM kept
), lines AS (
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
), cand AS (
  SELECT company, build_text, date_text, day, time_text, title, link, fetched_at AS seen_at, page_id AS source_id, 1 AS from_page FROM page_rows
  UNION ALL
  SELECT company, build_text, date_text, day, time_text, title, link, uploaded_at, export_id, 0 FROM export_rows
), ranked AS (
  SELECT *, CAST(regexp_replace(build_text, '^\s+|\s+$', '', 'g') AS BIGINT) AS build_id,
         row_number() OVER (PARTITION BY company, CAST(regexp_replace(build_text, '^\s+|\s+$', '', 'g') AS BIGINT) ORDER BY seen_at DESC, source_id DESC, from_page DESC) AS rn
  FROM cand WHERE regexp_matches(regexp_replace(build_text, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
), parsed AS (
  SELECT company, build_id, date_text, day, time_text,
         CASE WHEN regexp_replace(title, '^\s+|\s+$', '', 'g') IN ('', 'N/A', 'None') THEN NULL ELSE regexp_replace(title, '^\s+|\s+$', '', 'g') END AS patch_title,
         CASE WHEN regexp_replace(link, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE link END AS patch_link,
         CAST(coalesce(try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'), try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%Y/%m/%d'), try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%d %B %Y'), try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%d %b %Y'), try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%B %d, %Y'), try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%B %d %Y'), try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%b %d, %Y'), try_strptime(regexp_replace(date_text, '^\s+|\s+$', '', 'g'), '%b %d %Y')) AS DATE) AS patch_date
  FROM ranked WHERE rn = 1
), patches AS (
  SELECT *,
         CASE WHEN patch_date IS NULL OR regexp_replace(time_text, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE
           coalesce(try_strptime(strftime(patch_date, '%Y-%m-%d') || ' ' || regexp_replace(time_text, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S'),
                    try_strptime(strftime(patch_date, '%Y-%m-%d') || ' ' || regexp_replace(time_text, '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M')) END AS patch_ts,
         CAST(CASE WHEN patch_title IS NULL OR lower(patch_title) = 'no title' OR contains(lower(patch_title), 'hotfix') THEN 1 ELSE 0 END AS INTEGER) AS is_hotfix
  FROM parsed
)
SELECT company, patch_date AS date, CAST(sum(is_hotfix) AS BIGINT) AS hotfix_count, count(*) AS n_patches FROM patches WHERE patch_date IS NOT NULL GROUP BY 1, 2
