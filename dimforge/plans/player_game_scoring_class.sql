-- Game facts with the class of the player's latest season up to the game's, read from
-- the seasons themselves; a player is active in the seasons played.
WITH classes AS (
  SELECT DISTINCT player_name, season,
         CASE WHEN pts > 20 THEN 'star' WHEN pts > 15 THEN 'good' WHEN pts > 10 THEN 'average'
              ELSE 'bad' END AS scoring_class
  FROM player_seasons WHERE season <= 2022
), facts AS (
  SELECT d.game_id, team_id, player_id, g.season, g.game_date_est, pts
  FROM (SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY
          game_id, team_id, team_abbreviation, team_city, player_id, player_name, nickname,
          start_position, comment, min, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct,
          oreb, dreb, reb, ast, stl, blk, "to", pf, pts, plus_minus) AS rn
        FROM game_details) d
  JOIN (SELECT DISTINCT game_id, season, game_date_est FROM games) g USING (game_id)
  WHERE rn = 1
), names AS (SELECT DISTINCT player_id, player_name FROM player_ids)
SELECT f.game_id, f.team_id, f.player_id, f.season, f.pts, c.scoring_class,
       c.season = f.season AS is_active
FROM facts f LEFT JOIN names n USING (player_id)
ASOF LEFT JOIN classes c ON n.player_name = c.player_name AND f.season >= c.season
