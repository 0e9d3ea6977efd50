-- Search address for every distinct stored name.
SELECT player, 'https://hoops.example.net/search?q=' || translate(player, ' -', '++') AS url
FROM (SELECT DISTINCT player FROM prospect_rows WHERE player IS NOT NULL)
