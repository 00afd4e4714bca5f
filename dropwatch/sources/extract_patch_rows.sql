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
)
SELECT * FROM page_rows
