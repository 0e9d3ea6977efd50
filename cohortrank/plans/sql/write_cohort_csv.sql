-- Rows written per draft year.
WITH latest AS (
  SELECT * FROM prospect_rows
  QUALIFY row_number() OVER (PARTITION BY board_id, row_no ORDER BY loaded_at DESC, player DESC NULLS LAST) = 1
)
SELECT CASE WHEN regexp_matches(regexp_extract(source_file, '_([^_/]*)\.csv$', 1), '^[0-9]+$') THEN CAST(regexp_extract(source_file, '_([^_/]*)\.csv$', 1) AS INTEGER) END AS draft_year, count(*) AS rows_written FROM latest GROUP BY 1
