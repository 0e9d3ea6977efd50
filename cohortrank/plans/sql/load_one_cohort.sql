-- Rows of the 2016 draft year.
WITH latest AS (
  SELECT * FROM prospect_rows
  QUALIFY row_number() OVER (PARTITION BY board_id, row_no ORDER BY loaded_at DESC, player DESC NULLS LAST) = 1
)
SELECT board_id, row_no, CASE WHEN regexp_matches(regexp_extract(source_file, '_([^_/]*)\.csv$', 1), '^[0-9]+$') THEN CAST(regexp_extract(source_file, '_([^_/]*)\.csv$', 1) AS INTEGER) END AS draft_year, CASE WHEN pick IS NULL OR regexp_replace(pick, '^\s+|\s+$', '', 'g') = '' THEN 0 ELSE CASE WHEN regexp_matches(regexp_replace(pick, '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(pick, '^\s+|\s+$', '', 'g') AS INTEGER) END END AS pick, player
FROM latest WHERE CASE WHEN regexp_matches(regexp_extract(source_file, '_([^_/]*)\.csv$', 1), '^[0-9]+$') THEN CAST(regexp_extract(source_file, '_([^_/]*)\.csv$', 1) AS INTEGER) END = 2016
