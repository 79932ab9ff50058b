-- Player-game fact table.
WITH dd AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id, team_id, player_id ORDER BY
      game_id, team_id, team_abbreviation, team_city, player_id, player_name, nickname,
      start_position, comment, min, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct,
      oreb, dreb, reb, ast, stl, blk, "to", pf, pts, plus_minus) AS rn
    FROM game_details) WHERE rn = 1), g AS (SELECT DISTINCT game_id, game_date_est, season, home_team_id FROM games),
fact AS (
  SELECT g.game_date_est AS dim_game_date, g.season AS dim_season, dd.team_id AS dim_team_id,
         dd.player_id AS dim_player_id, dd.player_name AS dim_player_name,
         dd.start_position AS dim_start_position,
         dd.team_id = g.home_team_id AS dim_is_playing_at_home,
         coalesce(position('DNP' IN dd.comment) > 0, false) AS dim_did_not_play,
         coalesce(position('DND' IN dd.comment) > 0, false) AS dim_did_not_dress,
         coalesce(position('NWT' IN dd.comment) > 0, false) AS dim_not_with_team,
         CASE WHEN regexp_full_match(dd.min, '[0-9]+:[0-9]+')
                THEN CAST(split_part(dd.min, ':', 1) AS DOUBLE) + CAST(split_part(dd.min, ':', 2) AS DOUBLE) / 60
              WHEN regexp_full_match(dd.min, '[0-9]+') THEN CAST(dd.min AS DOUBLE) END AS m_minutes,
         fgm AS m_fgm, fga AS m_fga, fg3m AS m_fg3m, fg3a AS m_fg3a, ftm AS m_ftm, fta AS m_fta,
         oreb AS m_oreb, dreb AS m_dreb, reb AS m_reb, ast AS m_ast, stl AS m_stl, blk AS m_blk,
         "to" AS m_turnovers, pf AS m_pf, pts AS m_pts, plus_minus AS m_plus_minus
  FROM dd JOIN g ON dd.game_id = g.game_id)
SELECT * FROM fact
