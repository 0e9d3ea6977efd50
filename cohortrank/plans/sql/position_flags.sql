-- Four position flags; the first rule that holds wins.
WITH latest AS (
  SELECT * FROM prospect_rows
  QUALIFY row_number() OVER (PARTITION BY board_id, row_no ORDER BY loaded_at DESC, player DESC NULLS LAST) = 1
), p AS (SELECT board_id, row_no, upper(pos) AS u FROM latest),
f AS (
  SELECT board_id, row_no,
         CASE WHEN contains(u, 'G') THEN 'guard'
              WHEN contains(u, 'F') AND NOT contains(u, 'C') THEN 'forward'
              WHEN u = 'C' THEN 'center'
              WHEN contains(u, 'FC') OR contains(u, 'CF') THEN 'hybrid' END AS flag
  FROM p
)
SELECT board_id, row_no,
       CAST(coalesce(flag = 'guard', false) AS INTEGER) AS guard,
       CAST(coalesce(flag = 'forward', false) AS INTEGER) AS forward,
       CAST(coalesce(flag = 'center', false) AS INTEGER) AS center,
       CAST(coalesce(flag = 'hybrid', false) AS INTEGER) AS hybrid
FROM f
