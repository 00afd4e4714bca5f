WITH t AS (
  SELECT page_id, company,
    CASE WHEN regexp_matches(html, '(?is)<h1\b[^>]*\bitemprop\s*=\s*"name"[^>]*>(.*?)</h1>')
           THEN regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(html, '(?is)<h1\b[^>]*\bitemprop\s*=\s*"name"[^>]*>(.*?)</h1>', 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g')
         WHEN regexp_matches(html, '(?is)<title\b[^>]*>(.*?)</title>')
           THEN regexp_replace(split_part(regexp_replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(html, '(?is)<title\b[^>]*>(.*?)</title>', 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&nbsp;', ' '), '&#160;', ' '), '&amp;', '&'), '^\s+|\s+$', '', 'g'), '·', 1), '^\s+|\s+$', '', 'g') END AS game_title
  FROM patch_pages)
SELECT page_id, company, game_title,
       regexp_replace(regexp_replace(game_title, '[\/*?"<>|]', '', 'g'), '\s+', '_', 'g') AS slug FROM t
