-- One row per actor and film of the 2021 snapshot, with the film's position.
WITH af AS (SELECT DISTINCT * FROM actor_films),
yr AS (SELECT actorid, year, MAX(actor) AS actor,
              SUM(CAST(rating AS DECIMAL(3,1))) AS rating_sum, COUNT(*) AS n
       FROM af GROUP BY actorid, year),
firsts AS (SELECT actorid, MIN(year) AS f FROM af GROUP BY actorid),
spine AS (SELECT actorid, CAST(y AS INTEGER) AS current_year
          FROM firsts, generate_series(f, 2021) AS t(y)),
film_lists AS (
  SELECT sp.actorid, sp.current_year,
         list({'film': film, 'votes': votes, 'rating': rating, 'filmid': filmid}
              ORDER BY year, film, votes, rating, filmid) AS films
  FROM spine sp JOIN af ON af.actorid = sp.actorid AND af.year <= sp.current_year
  GROUP BY sp.actorid, sp.current_year),
latest AS (
  SELECT sp.actorid, sp.current_year, arg_max(yr.actor, yr.year) AS actor,
         arg_max(yr.rating_sum, yr.year) AS rating_sum, arg_max(yr.n, yr.year) AS n,
         MAX(yr.year) AS last_year
  FROM spine sp JOIN yr ON yr.actorid = sp.actorid AND yr.year <= sp.current_year
  GROUP BY sp.actorid, sp.current_year),
snap AS (
  SELECT l.actorid, l.actor, l.current_year, f.films,
         CASE WHEN rating_sum > 8 * n THEN 'star' WHEN rating_sum > 7 * n THEN 'good'
              WHEN rating_sum > 6 * n THEN 'average' ELSE 'bad' END AS quality_class,
         l.last_year = l.current_year AS is_active
  FROM latest l JOIN film_lists f USING (actorid, current_year))
, films_pos AS (
  SELECT actorid, actor, quality_class, is_active, current_year,
         generate_subscripts(films, 1) AS position, unnest(films) AS f
  FROM snap WHERE current_year = 2021)
SELECT actorid, actor, CAST(position AS INTEGER) AS position, f.film, f.votes, f.rating, f.filmid,
       quality_class, is_active
FROM films_pos
