"""DuckDB SQL stating what the catalogue analyses return, over a ``films`` view."""

FILMS_TOTAL_VOTES_SQL = """SELECT 'total_votes' AS metric, SUM(votes) AS value
FROM films WHERE isfinite(votes) GROUP BY 1"""

FILMS_AVERAGE_SCORE_SQL = """SELECT 'average_score' AS metric, SUM(score) / COUNT(score) AS value
FROM films WHERE isfinite(score) GROUP BY 1"""

FILMS_PER_GENRE_SQL = """SELECT genre, COUNT(*) AS n_films FROM films GROUP BY genre"""

FILMS_MEAN_RUNTIME_BY_RATING_SQL = """SELECT rating, SUM(runtime) / COUNT(runtime) AS avg_runtime
FROM films WHERE isfinite(runtime) GROUP BY rating"""

STAR_AVERAGE_SCORE_SQL = """SELECT star, SUM(score) / COUNT(score) AS avg_score
FROM films WHERE star IS NOT NULL AND star <> '' AND isfinite(score)
GROUP BY star HAVING COUNT(*) >= 10"""

GENRE_RATING_SCORES_SQL = """SELECT genre, rating, COUNT(*) AS n_scores, AVG(score) AS avg_score
FROM films WHERE genre IS NOT NULL AND rating IS NOT NULL AND isfinite(score)
GROUP BY genre, rating"""

YEARLY_FILM_STATS_SQL = """SELECT year, COUNT(*) AS n_rows,
  AVG(score) FILTER (WHERE isfinite(score)) AS avg_score,
  AVG(runtime) FILTER (WHERE isfinite(runtime)) AS avg_runtime,
  SUM(gross) AS total_gross
FROM films WHERE year IS NOT NULL GROUP BY year"""

DIRECTOR_FILM_COUNTS_SQL = """SELECT director, COUNT(DISTINCT film_id) AS n_films, COUNT(*) AS n_rows
FROM films WHERE director IS NOT NULL GROUP BY director"""

COMPANY_GROSS_TOTALS_SQL = """SELECT company, COUNT(*) AS n_rows, SUM(gross) AS total_gross
FROM films WHERE company IS NOT NULL AND gross IS NOT NULL GROUP BY company"""

DISTINCT_FILMS_SQL = """SELECT DISTINCT film_id, title, rating, genre, year, released, score, votes, director,
  writer, star, country, budget, gross, company, runtime FROM films"""

FILMS_REPORTS_SQL = """SELECT 'total_runtime' AS report, 'total_runtime' AS key, SUM(runtime) AS value
  FROM films WHERE isfinite(runtime) GROUP BY 1, 2
UNION ALL
SELECT 'average_runtime', 'average_runtime', SUM(runtime) / COUNT(runtime)
  FROM films WHERE isfinite(runtime) GROUP BY 1, 2
UNION ALL
SELECT 'actor_employment', star, CAST(COUNT(*) AS DOUBLE)
  FROM films WHERE star IS NOT NULL AND star <> '' GROUP BY star
UNION ALL
SELECT 'rating_average_votes', rating, SUM(votes) / COUNT(votes)
  FROM films WHERE rating IN ('G', 'PG', 'PG-13', 'R') AND isfinite(votes) GROUP BY rating
UNION ALL
SELECT 'genre_average_score', genre, SUM(score) / COUNT(score)
  FROM films WHERE genre IS NOT NULL AND genre <> '' AND isfinite(score)
  GROUP BY genre HAVING COUNT(*) >= 10"""

GENRE_TOP_FILMS_SQL = """
WITH f AS (SELECT DISTINCT film_id, title, genre, score, votes FROM films WHERE genre <> '' AND isfinite(score)),
r AS (SELECT *, row_number() OVER (PARTITION BY genre ORDER BY score DESC,
  CASE WHEN isfinite(votes) THEN votes END DESC NULLS LAST, film_id)::INT AS rank FROM f)
SELECT genre, rank, film_id, title, score, votes FROM r WHERE rank <= 10"""

RELEASE_CALENDAR_SQL = r"""
WITH f AS (SELECT DISTINCT film_id, released, gross FROM films),
d AS (SELECT gross, regexp_extract(released, '^(.*) \(([^()]+)\)$', 2) AS country,
  CASE WHEN regexp_full_match(released, '[A-Z][a-z]{2,} [0-9]{1,2}, [0-9]{4} \([^()]+\)')
    THEN try_strptime(regexp_extract(released, '^(.*) \(([^()]+)\)$', 1), '%B %d, %Y') END AS day FROM f)
SELECT date_trunc('month', day)::DATE AS release_month, CASE WHEN day IS NOT NULL THEN country END AS release_country,
  COUNT(*) AS n_films, SUM(gross) FILTER (WHERE isfinite(gross)) AS total_gross
FROM d GROUP BY 1, 2"""


_MEASURES = ("year", "score", "votes", "budget", "gross", "runtime")
FILM_CORRELATIONS_SQL = """WITH f AS (SELECT DISTINCT ON (film_id) * FROM films)
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, COUNT(*) AS n_films,
  CASE WHEN COUNT(DISTINCT {a}) > 1 AND COUNT(DISTINCT {b}) > 1 THEN corr({a}, {b}) END AS correlation
FROM f WHERE isfinite(CAST({a} AS DOUBLE)) AND isfinite(CAST({b} AS DOUBLE))"""
    for i, a in enumerate(_MEASURES)
    for b in _MEASURES[i + 1 :]
)
