-- Training rows plus the Unknown dummy row when no team is Unknown.
WITH latest AS (
  SELECT * FROM prospect_rows
  QUALIFY row_number() OVER (PARTITION BY board_id, row_no ORDER BY loaded_at DESC, player DESC NULLS LAST) = 1
),
typed AS (
  SELECT board_id, row_no, CASE WHEN regexp_matches(regexp_extract(source_file, '_([^_/]*)\.csv$', 1), '^[0-9]+$') THEN CAST(regexp_extract(source_file, '_([^_/]*)\.csv$', 1) AS INTEGER) END AS draft_year, CASE WHEN pick IS NULL OR regexp_replace(pick, '^\s+|\s+$', '', 'g') = '' THEN 0 ELSE CASE WHEN regexp_matches(regexp_replace(pick, '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(pick, '^\s+|\s+$', '', 'g') AS INTEGER) END END AS pick, player, team_x AS team, pos, ht,
         CASE WHEN regexp_matches(regexp_replace(wt, '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(wt, '^\s+|\s+$', '', 'g') AS INTEGER) END AS wt, CASE WHEN regexp_matches(regexp_replace(age_x, '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(age_x, '^\s+|\s+$', '', 'g') AS INTEGER) END AS age, league, CASE WHEN regexp_matches(regexp_replace(gp, '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(gp, '^\s+|\s+$', '', 'g') AS INTEGER) END AS gp,
         CASE WHEN regexp_matches(regexp_replace(ts_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(ts_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ts_pct,
         CASE WHEN regexp_matches(regexp_replace(efg_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(efg_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS efg_pct,
         CASE WHEN regexp_matches(regexp_replace(orb_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(orb_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS orb_pct,
         CASE WHEN regexp_matches(regexp_replace(drb_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(drb_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS drb_pct,
         CASE WHEN regexp_matches(regexp_replace(trb_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(trb_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS trb_pct,
         CASE WHEN regexp_matches(regexp_replace(ast_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(ast_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ast_pct,
         CASE WHEN regexp_matches(regexp_replace(tov_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(tov_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS tov_pct,
         CASE WHEN regexp_matches(regexp_replace(stl_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(stl_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS stl_pct,
         CASE WHEN regexp_matches(regexp_replace(blk_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(blk_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS blk_pct,
         CASE WHEN regexp_matches(regexp_replace(usg_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(usg_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS usg_pct,
         CASE WHEN regexp_matches(regexp_replace(total_s_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(total_s_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS total_s_pct,
         CASE WHEN regexp_matches(regexp_replace(ppr, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(ppr, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ppr,
         CASE WHEN regexp_matches(regexp_replace(pps, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(pps, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS pps,
         CASE WHEN regexp_matches(regexp_replace(ortg, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(ortg, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS ortg,
         CASE WHEN regexp_matches(regexp_replace(drtg, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(drtg, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS drtg,
         CASE WHEN regexp_matches(regexp_replace(per, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(per, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS per
  FROM latest
),
tr AS (SELECT board_id, row_no, team, pos, pick, CAST(gp AS DOUBLE) AS gp FROM typed WHERE draft_year IS NULL OR draft_year <> 2016)
SELECT * FROM tr
UNION ALL
SELECT NULL, NULL, 'Unknown', 'Unknown', 999, 0.0 WHERE NOT EXISTS (SELECT 1 FROM tr WHERE team = 'Unknown')
