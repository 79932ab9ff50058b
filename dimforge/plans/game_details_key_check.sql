-- Box-score keys that repeat or have a NULL part.
SELECT game_id, team_id, player_id, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM game_details x
         WHERE x.game_id IS NOT DISTINCT FROM k.game_id AND x.team_id IS NOT DISTINCT FROM k.team_id
           AND x.player_id IS NOT DISTINCT FROM k.player_id)) AS distinct_rows
FROM game_details k
GROUP BY game_id, team_id, player_id
HAVING COUNT(*) > 1 OR game_id IS NULL OR team_id IS NULL OR player_id IS NULL
