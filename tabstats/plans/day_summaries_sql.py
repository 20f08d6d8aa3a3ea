"""What the reports from day summaries return, as DuckDB SQL over ``film_lines``."""

from tabstats.plans.film_jobs_sql import LINES_CTE

PERIOD_REPORTS_SQL = f"""WITH {LINES_CTE},
days AS (
  SELECT *, TRY_CAST(regexp_extract(file_name, '(?:^|/)([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS day FROM reasons
),
spans AS (
  SELECT days.*, period, CAST(date_trunc(period, day) AS DATE) AS start_day
  FROM days CROSS JOIN (VALUES ('month'), ('quarter'), ('year')) AS p(period) WHERE day IS NOT NULL
)
SELECT period, start_day, 'total_runtime' AS report, 'total_runtime' AS key, SUM(runtime) AS value
  FROM spans WHERE r_runtime = 'ok' GROUP BY ALL
UNION ALL SELECT period, start_day, 'average_runtime', 'average_runtime', AVG(runtime)
  FROM spans WHERE r_runtime = 'ok' GROUP BY ALL
UNION ALL SELECT period, start_day, 'actor_employment', star, CAST(COUNT(*) AS DOUBLE)
  FROM spans WHERE r_actor = 'ok' GROUP BY ALL
UNION ALL SELECT period, start_day, 'rating_average_votes', rating, AVG(votes)
  FROM spans WHERE r_rating = 'ok' GROUP BY ALL
UNION ALL SELECT period, start_day, 'genre_average_score', genre, AVG(score)
  FROM spans WHERE r_genre = 'ok' GROUP BY ALL HAVING COUNT(score) >= 10"""
