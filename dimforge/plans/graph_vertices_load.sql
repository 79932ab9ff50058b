-- Vertex table: games, players and teams.
WITH game_v AS (
  SELECT DISTINCT CAST(game_id AS VARCHAR) AS identifier, 'game' AS type,
         CAST(json_object('pts_home', pts_home, 'pts_away', pts_away,
                'winning_team', CASE WHEN home_team_wins = 1 THEN home_team_id ELSE visitor_team_id END) AS VARCHAR) AS properties
  FROM games),
player_agg AS (
  SELECT player_id, MAX(player_name) AS player_name, COUNT(*) AS number_of_games,
         SUM(pts) AS total_points, list(DISTINCT team_id ORDER BY team_id) AS teams
  FROM game_details GROUP BY player_id),
player_v AS (
  SELECT CAST(player_id AS VARCHAR) AS identifier, 'player' AS type,
         CAST(json_object('player_name', player_name, 'number_of_games', number_of_games,
                'total_points', total_points, 'teams', teams) AS VARCHAR) AS properties
  FROM player_agg),
team_first AS (
  SELECT team_id, arg_min({'abbreviation': abbreviation, 'nickname': nickname, 'city': city,
                           'arena': arena, 'yearfounded': yearfounded}, arena) AS t
  FROM teams GROUP BY team_id),
team_v AS (
  SELECT CAST(team_id AS VARCHAR) AS identifier, 'team' AS type,
         CAST(json_object('abbreviation', t.abbreviation, 'nickname', t.nickname, 'city', t.city,
                'arena', t.arena, 'year_founded', t.yearfounded) AS VARCHAR) AS properties
  FROM team_first),
vertices AS (SELECT * FROM game_v UNION ALL SELECT * FROM player_v UNION ALL SELECT * FROM team_v)
SELECT * FROM vertices
