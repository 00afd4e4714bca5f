SELECT company, launch_date AS launch_text, CAST(coalesce(try_strptime(regexp_replace(launch_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'), try_strptime(regexp_replace(launch_date, '^\s+|\s+$', '', 'g'), '%Y/%m/%d'), try_strptime(regexp_replace(launch_date, '^\s+|\s+$', '', 'g'), '%B %d, %Y'), try_strptime(regexp_replace(launch_date, '^\s+|\s+$', '', 'g'), '%d %b %Y'), try_strptime(regexp_replace(launch_date, '^\s+|\s+$', '', 'g'), '%d %B %Y')) AS DATE) AS launch_day FROM publishers
