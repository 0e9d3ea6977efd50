-- Assist over turnover percentage, or the assist value when the divisor is zero or missing.
WITH latest AS (
  SELECT * FROM prospect_rows
  QUALIFY row_number() OVER (PARTITION BY board_id, row_no ORDER BY loaded_at DESC, player DESC NULLS LAST) = 1
), v AS (SELECT board_id, row_no, CASE WHEN regexp_matches(regexp_replace(ast_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(ast_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ast, CASE WHEN regexp_matches(regexp_replace(tov_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(tov_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS tov FROM latest)
SELECT board_id, row_no, CASE WHEN tov IS NOT NULL AND tov <> 0 THEN ast / tov ELSE ast END AS ratio
FROM v
