-- Players, actors and teams in one entity table with a property map.
WITH ps AS (
  SELECT player_name,
         arg_max(country, season) FILTER (WHERE country IS NOT NULL) AS country,
         arg_max(college, season) FILTER (WHERE college IS NOT NULL) AS college
  FROM player_seasons GROUP BY player_name),
af AS (
  SELECT actorid, MAX(year) AS last_year, MIN(year) AS first_year FROM actor_films GROUP BY actorid),
an AS (
  SELECT a.actorid, MAX(a.actor) AS name FROM actor_films a JOIN af ON af.actorid = a.actorid AND a.year = af.last_year
  GROUP BY a.actorid),
tm AS (
  SELECT team_id, arg_min({'abbreviation': abbreviation, 'city': city, 'arena': arena, 'nickname': nickname},
                          (arena, abbreviation, city, nickname)) AS t
  FROM teams GROUP BY team_id)
SELECT 'player' AS source, player_name AS identifier, player_name AS name,
       map_from_entries(list_filter([('country', country), ('college', college)], lambda x: x[2] IS NOT NULL)) AS other_properties
FROM ps
UNION ALL
SELECT 'actor', af.actorid, an.name,
       MAP {'first_year': CAST(first_year AS VARCHAR), 'last_year': CAST(last_year AS VARCHAR)}
FROM af JOIN an USING (actorid)
UNION ALL
SELECT 'team', CAST(team_id AS VARCHAR), t.nickname,
       map_from_entries(list_filter([('abbreviation', t.abbreviation), ('city', t.city), ('arena', t.arena)], lambda x: x[2] IS NOT NULL))
FROM tm
