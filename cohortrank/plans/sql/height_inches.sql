-- Heights written feet-dash-inches as total inches.
WITH latest AS (
  SELECT * FROM prospect_rows
  QUALIFY row_number() OVER (PARTITION BY board_id, row_no ORDER BY loaded_at DESC, player DESC NULLS LAST) = 1
)
SELECT board_id, row_no, ht,
       CASE WHEN regexp_matches(regexp_replace(ht, '^\s+|\s+$', '', 'g'), '^\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*$')
            THEN CAST(regexp_extract(regexp_replace(ht, '^\s+|\s+$', '', 'g'), '^\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*$', 1) AS INTEGER) * 12 + CAST(regexp_extract(regexp_replace(ht, '^\s+|\s+$', '', 'g'), '^\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*$', 2) AS INTEGER) END AS inches
FROM latest
