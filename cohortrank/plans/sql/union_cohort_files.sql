-- Main and college rows stacked by name, repeats kept.
SELECT 'main' AS origin, source_file, board_id, row_no, player, pick, team_x, NULL AS team, NULL AS school, player_link
FROM prospect_rows
UNION ALL
SELECT 'college' AS origin, source_file, board_id, row_no, player, pick, NULL AS team_x, team, school, NULL AS player_link
FROM college_rows
