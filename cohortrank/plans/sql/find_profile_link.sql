-- First player-summary link of each search page, made absolute.
SELECT page_id, query_name,
       'https://hoops.example.net' || list_filter(regexp_extract_all(html, 'href="([^"]*)"', 1),
                                                  lambda h: starts_with(h, '/player/') AND contains(h, '/Summary/'))[1] AS profile_url
FROM search_pages
