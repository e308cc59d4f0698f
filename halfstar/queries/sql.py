"""DuckDB SQL fragments used to build the ``*_SQL`` reference queries.

Most are lists of CTEs for a ``WITH`` clause. They are naive row-wise and pairwise implementations of the definitions
and share no optimizations with the Spark code they validate.
"""

from collections.abc import Sequence

RATED_CTE = "rated AS (SELECT * FROM ratings WHERE rating IS NOT NULL)"

VALID_EVENTS_CTE = """
events AS (
    SELECT DISTINCT * FROM rating_feed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rated_at IS NOT NULL AND rating BETWEEN 0.5 AND 5
)"""


def week(time_expr: str) -> str:
    """Build an expression that rounds a timestamp to the nearest Sunday, counting weeks from Sunday 1970-01-04."""
    return f"(DATE '1970-01-04' + 7 * floor((epoch({time_expr}) + 43200) / 604800)::INTEGER)"


def rmse(error_expr: str) -> str:
    return f"sqrt(avg(pow({error_expr}, 2)))"


def merged_ratings(events: str) -> str:
    """Build the ``merged`` CTE, which upserts the latest events into the ratings and records each ``outcome``."""
    return f"""
winners AS (
    FROM {events} QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) = 1
),
decided AS (
    SELECT user_id, movie_id, stored.rating AS old_rating, stored.rated_at AS old_time,
           winners.rating AS new_rating, winners.rated_at AS new_time,
           CASE WHEN stored.user_id IS NULL THEN 'inserted'
                WHEN new_time > coalesce(old_time, '-infinity') THEN 'updated' ELSE 'kept' END AS outcome
    FROM ratings AS stored FULL JOIN winners USING (user_id, movie_id)
),
merged AS MATERIALIZED (
    SELECT user_id, movie_id, if(outcome = 'kept', old_rating, new_rating) AS rating,
           if(outcome = 'kept', old_time, new_time) AS rated_at, outcome
    FROM decided
)"""


def holdout_split(source: str) -> str:
    """Build the holdout split CTEs: ``split``, ``development`` and ``holdout``."""
    return f"""
cuts AS MATERIALIZED (
    SELECT DISTINCT unnest(quartiles) AS cut
    FROM (SELECT quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]) AS quartiles FROM {source})
),
bands AS MATERIALIZED (
    SELECT rating,
           coalesce(max(cut) FILTER (cut < rating), min(cut)) AS low,
           coalesce(min(cut) FILTER (cut >= rating AND cut > (SELECT min(cut) FROM cuts)), max(cut)) AS high
    FROM (SELECT DISTINCT rating FROM {source}), cuts GROUP BY rating
),
drawn AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY high ORDER BY md5('1:' || user_id || ':' || movie_id))
              <= ceil(count(*) OVER (PARTITION BY high) / 10) AS picked
    FROM {source} JOIN bands USING (rating)
),
split AS MATERIALIZED (
    SELECT *, if(held, 'holdout', 'development') AS subset, picked AND NOT held AS moved_back
    FROM (
        SELECT *, picked AND user_id IN (SELECT user_id FROM drawn WHERE NOT picked)
                         AND movie_id IN (SELECT movie_id FROM drawn WHERE NOT picked) AS held
        FROM drawn
    )
),
development AS (SELECT user_id, movie_id, rating, rated_at FROM split WHERE NOT held),
holdout AS (SELECT user_id, movie_id, rating, rated_at FROM split WHERE held)"""


def train_test_split(source: str) -> str:
    """Build the train/test split CTEs: ``sided``, ``train`` and ``test``."""
    return f"""
sided AS MATERIALIZED (
    SELECT *, min(side) OVER (PARTITION BY movie_id) <> max(side) OVER (PARTITION BY movie_id) AS kept
    FROM (
        SELECT *, if(row_number() OVER (PARTITION BY user_id ORDER BY md5('2023:' || user_id || ':' || movie_id))
                     <= ceil(count(*) OVER (PARTITION BY user_id) / 5), 'test', 'train') AS side
        FROM {source}
    )
),
train AS (SELECT user_id, movie_id, rating, rated_at FROM sided WHERE kept AND side = 'train'),
test AS (SELECT user_id, movie_id, rating, rated_at FROM sided WHERE kept AND side = 'test')"""


def baseline(
    name: str, source: str, movie_penalty: str = "2.3", user_penalty: str = "4.8"
) -> str:
    """Build the baseline model CTEs: ``<name>_mu``, ``<name>_movie`` and ``<name>_user``."""
    return f"""
{name}_mu AS MATERIALIZED (SELECT avg(rating) AS mu FROM {source}),
{name}_movie AS MATERIALIZED (
    SELECT movie_id, mu, count(*) AS n_movie, sum(rating - mu) / (count(*) + {movie_penalty}::DOUBLE) AS b_i
    FROM {source}, {name}_mu GROUP BY movie_id, mu
),
{name}_user AS MATERIALIZED (
    SELECT user_id, count(*) AS n_user, sum(rating - mu - b_i) / (count(*) + {user_penalty}::DOUBLE) AS b_u
    FROM {source} JOIN {name}_movie USING (movie_id) GROUP BY user_id
)"""


def join_baseline(source: str, model: str) -> str:
    """Build a ``FROM`` clause that inner-joins ``source`` to the movie and user effects of a ``baseline``."""
    return f"{source} JOIN {model}_movie USING (movie_id) JOIN {model}_user USING (user_id)"


def line(name: str, points: str) -> str:
    """Build the linear regression CTE ``<name>``, a single row with ``slope`` and ``intercept``."""
    return f"""
{name} AS MATERIALIZED (
    SELECT if(count(DISTINCT x) < 2, 0, regr_slope(y, x)) AS slope,
           if(count(DISTINCT x) < 2, avg(y), regr_intercept(y, x)) AS intercept
    FROM {points}
)"""


def neighbour_means(name: str, points: str, query_points: str, k: str = "9") -> str:
    """Build the kNN CTE ``<name>``, with ``x``, ``n_neighbours`` and ``knn`` per distinct ``x`` in ``query_points``."""
    return f"""
{name} AS MATERIALIZED (
    SELECT x0 AS x, count(*) AS n_neighbours, avg(y) AS knn
    FROM (
        SELECT x0, y FROM (SELECT DISTINCT x AS x0 FROM {query_points} WHERE x IS NOT NULL), {points}
        QUALIFY rank() OVER (PARTITION BY x0 ORDER BY abs(x - x0)) <= {k}
    )
    GROUP BY x0
)"""


def loess_fits(name: str, points: str, query_points: str, span: str = "0.5") -> str:
    """Build the LOESS CTE ``<name>``, with ``x`` and ``loess`` per distinct ``x`` in ``query_points``."""
    return f"""
{name}_pairs AS MATERIALIZED (
    SELECT x0, x, y, abs(x - x0) AS d, row_number() OVER (PARTITION BY x0 ORDER BY abs(x - x0)) AS nth
    FROM (SELECT DISTINCT x AS x0 FROM {query_points} WHERE x IS NOT NULL), {points}
),
{name}_weights AS MATERIALIZED (
    SELECT *, if(d < h, pow(1 - pow(d / h, 3), 3), 0) AS w
    FROM {name}_pairs JOIN (
        SELECT x0, min(d) AS closest, max(d) AS h FROM {name}_pairs
        WHERE nth <= (SELECT greatest(1, floor({span} * count(*))) FROM {points}) GROUP BY x0
    ) USING (x0)
),
{name} AS MATERIALIZED (
    SELECT x0 AS x,
           if(count(DISTINCT x) FILTER (d < h) < 2, avg(y) FILTER (d = closest),
              mean_y + (x0 - mean_x) * sum(w * (x - mean_x) * (y - mean_y)) / sum(w * pow(x - mean_x, 2))) AS loess
    FROM {name}_weights JOIN (
        SELECT x0, sum(w * x) / sum(w) AS mean_x, sum(w * y) / sum(w) AS mean_y FROM {name}_weights GROUP BY x0
    ) USING (x0)
    GROUP BY x0, mean_x, mean_y
)"""


def smoother_scores(name: str, base_expr: str, terms: str) -> str:
    """Build the CTE ``<name>`` with the test RMSE of each smoother fitted to the residuals of ``base_expr``.

    ``terms`` must include the ``side``, ``point`` and ``x`` columns.
    """
    return f"""
{name}_rows AS (SELECT side, point, x, rating - ({base_expr}) AS residual FROM {terms} WHERE {base_expr} IS NOT NULL),
{name}_points AS MATERIALIZED (SELECT x, avg(residual) AS y FROM {name}_rows WHERE side = 'train' GROUP BY point, x),
{name}_tested AS MATERIALIZED (SELECT x, residual FROM {name}_rows WHERE side = 'test'),
{line(f"{name}_line", f"{name}_points")},
{loess_fits(f"{name}_fits", f"{name}_points", f"{name}_tested")},
{neighbour_means(f"{name}_means", f"{name}_points", f"{name}_tested")},
{name} AS (
    SELECT '{base_expr}' AS base, (SELECT count(*) FROM test) AS n_total, count(*) AS n_scored,
           {rmse("residual - intercept - slope * x")} AS rmse_linear, {rmse("residual - loess")} AS rmse_loess,
           {rmse("residual - knn")} AS rmse_knn, least(rmse_linear, rmse_loess, rmse_knn) AS rmse_best
    FROM {name}_tested LEFT JOIN {name}_fits USING (x) LEFT JOIN {name}_means USING (x), {name}_line
)"""


def additive_model(
    name: str,
    source: str,
    movies: str = "movies",
    penalties: tuple[str, str] = ("2.3", "4.8"),
    neighbours: tuple[str, str] = ("9", "9"),
    min_support: int = 1000,
) -> str:
    """Build the additive model CTEs.

    Extends ``baseline`` with ``<name>_rate``, ``_weeks`` (smoother input points), ``_week``, ``_leftover``
    (per-rating residuals) and ``_genres``.
    """
    return f"""{baseline(name, source, *penalties)},
{name}_rows AS MATERIALIZED (
    SELECT movie_id, release_year, genres, {week("rated_at")} AS week, rating - mu - b_i - b_u AS residual
    FROM {join_baseline(source, name)} LEFT JOIN {movies} USING (movie_id)
),
{name}_rates AS MATERIALIZED (
    SELECT movie_id, count(*) AS n, count(*) / (2023 - release_year) AS x, avg(residual) AS y
    FROM {name}_rows WHERE release_year < 2023 GROUP BY movie_id, release_year
),
{neighbour_means(f"{name}_rate_means", f"{name}_rates", f"{name}_rates", neighbours[0])},
{name}_rate AS MATERIALIZED (
    SELECT movie_id, n AS n_rate, knn AS b_r FROM {name}_rates JOIN {name}_rate_means USING (x)
),
{name}_weeks AS MATERIALIZED (
    SELECT week, count(*) AS n, epoch(week) AS x, avg(residual - b_r) AS y
    FROM {name}_rows JOIN {name}_rate USING (movie_id) WHERE week IS NOT NULL GROUP BY week
),
{neighbour_means(f"{name}_week_means", f"{name}_weeks", f"{name}_weeks", neighbours[1])},
{name}_week AS MATERIALIZED (SELECT week, n AS n_week, knn AS b_d FROM {name}_weeks JOIN {name}_week_means USING (x)),
{name}_leftover AS MATERIALIZED (
    SELECT genres, residual - b_r - b_d AS residual
    FROM {name}_rows JOIN {name}_rate USING (movie_id) JOIN {name}_week USING (week) WHERE genres IS NOT NULL
),
{name}_genres AS MATERIALIZED (
    SELECT genres, count(*) AS n_genres, avg(residual) AS b_g
    FROM {name}_leftover GROUP BY genres HAVING count(*) >= {min_support}
)"""


def model_terms(
    name: str,
    model: str,
    source: str,
    time_expr: str = "rated_at",
    movies: str = "movies",
    k: str = "9",
) -> str:
    """Build the CTE ``<name>``, which adds every ``additive_model`` term and a ``prediction`` to ``source``.

    The prediction is null if any term is null.
    """
    return f"""
{name}_dated AS MATERIALIZED (SELECT *, epoch({week(time_expr)}) AS x FROM {source}),
{neighbour_means(f"{name}_week_means", f"{model}_weeks", f"{name}_dated", k)},
{name} AS MATERIALIZED (
    SELECT * EXCLUDE (knn), knn AS b_d, mu + b_i + b_u + b_r + knn + b_g AS prediction
    FROM {name}_dated CROSS JOIN {model}_mu
    LEFT JOIN (SELECT movie_id, n_movie, b_i FROM {model}_movie) USING (movie_id)
    LEFT JOIN {model}_user USING (user_id)
    LEFT JOIN {model}_rate USING (movie_id)
    LEFT JOIN {name}_week_means USING (x)
    LEFT JOIN {movies} USING (movie_id)
    LEFT JOIN {model}_genres USING (genres)
)"""


def scores(methods: Sequence[str], terms: str, first_step: int = 1) -> str:
    """Build a query with one numbered RMSE row per method. Each method's name is also its prediction expression."""
    return "\nUNION ALL ".join(
        f"SELECT {step} AS step, '{method}' AS method, count(*) AS n_total, count({method}) AS n_scored,"
        f" {rmse(f'rating - ({method})')} AS rmse FROM {terms}"
        for step, method in enumerate(methods, first_step)
    )


ZERO_FILLED_PREDICTION = "mu + " + " + ".join(
    f"coalesce({term}, 0)" for term in ("b_i", "b_u", "b_r", "b_d", "b_g")
)

# Grid search over regularization penalties, fitted on train and scored on test. ``movie_curve`` and ``user_curve``
# hold the RMSE per penalty; ``best_movie`` and ``best_user`` hold the penalties that minimize it.
PENALTY_CURVES_CTES = f"""
grid AS (SELECT step::INTEGER AS step, step / 10 AS penalty FROM range(101) AS steps(step)),
train_mean AS MATERIALIZED (SELECT avg(rating) AS mu FROM train),
movie_sums AS MATERIALIZED (
    SELECT movie_id, mu, sum(rating - mu) AS movie_sum, count(*) AS n_movie FROM train, train_mean GROUP BY ALL
),
movie_curve AS MATERIALIZED (
    SELECT step, penalty, count(rating) AS n_scored, {rmse("rating - mu - movie_sum / (n_movie + penalty)")} AS rmse
    FROM grid LEFT JOIN (test JOIN movie_sums USING (movie_id)) ON true GROUP BY step, penalty
),
best_movie AS MATERIALIZED (SELECT penalty AS movie_penalty FROM movie_curve ORDER BY round(rmse, 13), step LIMIT 1),
movie_means AS (SELECT movie_id, mu + movie_sum / (n_movie + movie_penalty) AS movie_mean FROM movie_sums, best_movie),
user_sums AS MATERIALIZED (
    SELECT user_id, sum(rating - movie_mean) AS user_sum, count(*) AS n_user
    FROM train JOIN movie_means USING (movie_id) GROUP BY user_id
),
user_curve AS MATERIALIZED (
    SELECT step, penalty, count(rating) AS n_scored,
           {rmse("rating - movie_mean - user_sum / (n_user + penalty)")} AS rmse
    FROM grid LEFT JOIN (test JOIN movie_means USING (movie_id) JOIN user_sums USING (user_id)) ON true
    GROUP BY step, penalty
),
best_user AS MATERIALIZED (SELECT penalty AS user_penalty FROM user_curve ORDER BY round(rmse, 13), step LIMIT 1)"""

HOLDOUT_CTES = f"{RATED_CTE}, {holdout_split('rated')}"
TRAIN_TEST_CTES = f"{RATED_CTE}, {train_test_split('rated')}"
