-- Each credit with the class valid in its year.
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
, flagged AS (
  SELECT actorid, actor, current_year, quality_class, is_active,
         CASE WHEN lag(quality_class) OVER w IS NOT DISTINCT FROM quality_class
               AND lag(is_active) OVER w IS NOT DISTINCT FROM is_active
               AND lag(current_year) OVER w = current_year - 1 THEN 0 ELSE 1 END AS starts
  FROM snap WHERE current_year <= 2021
  WINDOW w AS (PARTITION BY actorid ORDER BY current_year)
), streaks AS (
  SELECT *, SUM(starts) OVER (PARTITION BY actorid ORDER BY current_year
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak
  FROM flagged
), scd AS (
  SELECT actorid, arg_max(actor, current_year) AS actor, ANY_VALUE(quality_class) AS quality_class,
         ANY_VALUE(is_active) AS is_active, MIN(current_year) AS start_date,
         MAX(current_year) AS end_date, 2021 AS current_year
  FROM streaks GROUP BY actorid, streak
)
SELECT c.actorid, c.filmid, c.year, s.quality_class, s.is_active
FROM (SELECT DISTINCT actorid, filmid, year FROM actor_films) c
LEFT JOIN scd s ON s.actorid = c.actorid AND c.year BETWEEN s.start_date AND s.end_date
