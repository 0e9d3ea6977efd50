-- Games and the 16 statistics of the latest version of each board row as numbers.
WITH latest AS (
  SELECT * FROM prospect_rows
  QUALIFY row_number() OVER (PARTITION BY board_id, row_no ORDER BY loaded_at DESC, player DESC NULLS LAST) = 1
)
SELECT board_id, row_no,
       CASE WHEN regexp_matches(regexp_replace(gp, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(gp, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS gp,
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
       CASE WHEN regexp_matches(regexp_replace(per, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(per, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS per,
       CAST((CASE WHEN gp IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(gp, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(gp, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ts_pct IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(ts_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(ts_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN efg_pct IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(efg_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(efg_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN orb_pct IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(orb_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(orb_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN drb_pct IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(drb_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(drb_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN trb_pct IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(trb_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(trb_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ast_pct IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(ast_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(ast_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN tov_pct IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(tov_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(tov_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN stl_pct IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(stl_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(stl_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN blk_pct IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(blk_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(blk_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN usg_pct IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(usg_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(usg_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN total_s_pct IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(total_s_pct, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(total_s_pct, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ppr IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(ppr, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(ppr, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN pps IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(pps, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(pps, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN ortg IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(ortg, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(ortg, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN drtg IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(drtg, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(drtg, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) + (CASE WHEN per IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(per, '^\s+|\s+$', '', 'g'), '^-?([0-9]+(\.[0-9]+)?|\.[0-9]+)$') THEN CAST(regexp_replace(per, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS n_bad
FROM latest
