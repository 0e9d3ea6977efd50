-- Pick as an integer, missing as 0; drafted when 1 to 60.
WITH latest AS (
  SELECT * FROM prospect_rows
  QUALIFY row_number() OVER (PARTITION BY board_id, row_no ORDER BY loaded_at DESC, player DESC NULLS LAST) = 1
), v AS (SELECT board_id, row_no, CASE WHEN pick IS NULL OR regexp_replace(pick, '^\s+|\s+$', '', 'g') = '' THEN 0 ELSE CASE WHEN regexp_matches(regexp_replace(pick, '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(pick, '^\s+|\s+$', '', 'g') AS INTEGER) END END AS pick FROM latest)
SELECT board_id, row_no, pick, coalesce(pick BETWEEN 1 AND 60, false) AS drafted FROM v
