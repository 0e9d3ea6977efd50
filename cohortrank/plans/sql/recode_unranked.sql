-- Undrafted pick 0 becomes rank 61; label is minus rank.
WITH latest AS (
  SELECT * FROM prospect_rows
  QUALIFY row_number() OVER (PARTITION BY board_id, row_no ORDER BY loaded_at DESC, player DESC NULLS LAST) = 1
), v AS (SELECT board_id, row_no, CASE WHEN pick IS NULL OR regexp_replace(pick, '^\s+|\s+$', '', 'g') = '' THEN 0 ELSE CASE WHEN regexp_matches(regexp_replace(pick, '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(pick, '^\s+|\s+$', '', 'g') AS INTEGER) END END AS pick FROM latest),
r AS (SELECT board_id, row_no, CASE WHEN pick = 0 THEN 61 ELSE pick END AS rank FROM v)
SELECT board_id, row_no, rank, -rank AS label FROM r
