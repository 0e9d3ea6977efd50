-- Heights in centimetres: marks deleted, split on dashes and white space, two integers.
WITH latest AS (
  SELECT * FROM prospect_rows
  QUALIFY row_number() OVER (PARTITION BY board_id, row_no ORDER BY loaded_at DESC, player DESC NULLS LAST) = 1
)
SELECT board_id, row_no, ht,
       CASE WHEN regexp_matches(translate(ht, '''"', ''), '^[\s-]*([0-9]+)[\s-]+([0-9]+)[\s-]*$')
            THEN 30.48 * CAST(regexp_extract(translate(ht, '''"', ''), '^[\s-]*([0-9]+)[\s-]+([0-9]+)[\s-]*$', 1) AS DOUBLE) + 2.54 * CAST(regexp_extract(translate(ht, '''"', ''), '^[\s-]*([0-9]+)[\s-]+([0-9]+)[\s-]*$', 2) AS DOUBLE) END AS cm
FROM latest
