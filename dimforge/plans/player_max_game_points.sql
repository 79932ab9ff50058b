-- Most points in one game by player; players who share their greatest name count as one.
SELECT greatest_name AS player_name, max(best) AS max_pts
FROM (SELECT max(player_name) AS greatest_name, max(pts) AS best FROM game_details GROUP BY player_id)
GROUP BY greatest_name
