-- Body mass index from raw weight (lb) and height in centimetres.
WITH latest AS (
  SELECT * FROM prospect_rows
  QUALIFY row_number() OVER (PARTITION BY board_id, row_no ORDER BY loaded_at DESC, player DESC NULLS LAST) = 1
), v AS (
  SELECT board_id, row_no, CASE WHEN regexp_matches(regexp_replace(wt, '^\s+|\s+$', '', 'g'), '^-?[0-9]+$') THEN TRY_CAST(regexp_replace(wt, '^\s+|\s+$', '', 'g') AS INTEGER) END AS lb,
         CASE WHEN regexp_matches(translate(ht, '''"', ''), '^[\s-]*([0-9]+)[\s-]+([0-9]+)[\s-]*$')
              THEN 30.48 * CAST(regexp_extract(translate(ht, '''"', ''), '^[\s-]*([0-9]+)[\s-]+([0-9]+)[\s-]*$', 1) AS DOUBLE) + 2.54 * CAST(regexp_extract(translate(ht, '''"', ''), '^[\s-]*([0-9]+)[\s-]+([0-9]+)[\s-]*$', 2) AS DOUBLE) END AS cm
  FROM latest
)
SELECT board_id, row_no, CASE WHEN cm <> 0 THEN lb * 0.453592 / ((cm / 100.0) * (cm / 100.0)) END AS bmi
FROM v
