"""Blocks of made-up web pages, labelled by hand: the table that the main-text classifier learns from.

A blank line begins another page. Each line is a block: whether it belongs to the main text, its words, how many of
them are links, and the elements around it from the outermost on, each with its class or id after a full stop.
"""

BLOCKS = """\
- 3 3 header a
- 1 1 nav ul li
- 1 1 nav ul li
- 2 2 nav ul li
- 12 0 div.ad
+ 9 0 article h1
+ 64 0 article p
+ 3 0 article p
+ 1 0 article p
+ 41 5 article p
- 14 0 footer

- 1 1 nav ul li
- 4 1 div.cookie-notice p
- 30 2 div.cookie-notice p
+ 6 0 main h1
+ 5 0 main h2
+ 80 2 main p
+ 2 2 main p
+ 7 0 main ul li
+ 4 4 main ul li
+ 30 0 main p
- 3 0 main aside h3
- 45 0 main aside p
- 8 8 main aside ul li
- 25 3 footer p

- 5 5 div.header
- 1 1 div.menu a
- 1 1 div.menu a
+ 8 0 div h1
+ 55 0 div p
+ 90 4 div p
+ 4 0 div h2
+ 70 0 div p
+ 38 1 div p
- 2 2 div
- 3 3 div
- 9 4 div.footer

- 2 2 div
- 3 3 div
- 2 2 div
+ 7 0 div
+ 120 3 div
+ 61 0 div
+ 5 0 div
+ 85 1 div
- 4 4 div
- 5 5 div
- 6 2 div

- 2 2 td
- 2 2 td
- 1 1 td
+ 48 0 td p
+ 66 2 td p
+ 34 0 td p
- 3 3 td
- 4 3 td

- 1 1 nav a
+ 11 0 article header h1
+ 75 1 article p
+ 6 0 article blockquote
+ 52 0 article p
- 4 0 article div.newsletter p
- 22 0 article div.newsletter form
- 2 0 article section.comments h2
- 35 0 article section.comments article p
- 60 1 article section.comments article p
- 3 3 article div.related li
- 9 9 article div.related li
- 5 2 article footer

- 6 0 div.banner
+ 10 0 div.content h1
+ 2 0 div.content p
+ 95 0 div.content p
+ 17 17 div.content p
+ 44 3 div.content p
- 28 0 div.sidebar p
- 3 3 div.sidebar li
- 40 0 div.promo p
- 70 0 div.comments p
- 33 0 div.comments p
- 2 2 div.share a

- 2 2 div
- 6 0 div
- 3 3 div
- 1 1 div
+ 9 0 div
+ 71 2 div
+ 12 0 div
+ 58 0 div
- 4 4 div
- 8 0 div
- 3 3 div

- 1 1 td
- 5 0 td
- 2 2 td
+ 40 1 td
+ 3 0 td
+ 64 0 td
- 2 2 td
- 9 0 td

- 18 0 div.notice
+ 4 0 article h1
+ 1 0 article p
- 7 0 footer

- 52 0 form p
- 2 0 form label
+ 130 6 article p
+ 88 0 article p
- 90 0 aside p
- 110 2 footer p
"""
