"""CTEs shared by the queries' reference SQL statements (DuckDB dialect).

They favour readability over performance: they compare all pairs and sort whole tables.
"""

USABLE_RATINGS_CTE = """usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
      AND rating BETWEEN 0.5 AND 5
)"""

LATEST_RATINGS_CTE = f"""{USABLE_RATINGS_CTE}, latest AS (
    SELECT * FROM usable
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1
)"""

SPLIT_CTE = f"""{USABLE_RATINGS_CTE}, aged AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY ts DESC, movie_id DESC, rating DESC) AS age
    FROM usable
    QUALIFY count(*) OVER (PARTITION BY user_id) >= 5
), labelled AS (
    SELECT * EXCLUDE (age),
        CASE age WHEN 1 THEN 'test' WHEN 2 THEN 'validation' ELSE 'train' END AS split
    FROM aged
), train AS (
    SELECT * FROM labelled WHERE split = 'train'
), warm AS (
    SELECT * FROM labelled WHERE split <> 'train' AND movie_id IN (SELECT movie_id FROM train)
)"""

POPULARITY_CTE = """chart AS (
    SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
        row_number() OVER (ORDER BY count(*) DESC, avg(rating) DESC, movie_id) AS pos
    FROM train GROUP BY movie_id
    QUALIFY pos <= 100
)"""

SPLIT_NAMES_CTE = "names(split) AS (VALUES ('train'), ('validation'), ('test'))"

INTERACTIONS_CTE = """links AS (
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
)"""

MOVIE_SETS_CTE = f"""{INTERACTIONS_CTE}, sets AS (
    SELECT user_id, count(*) AS n_movies, list(movie_id ORDER BY movie_id) AS movie_ids
    FROM links GROUP BY user_id HAVING count(*) >= 5
)"""

SIMILAR_USERS_CTE = f"""{MOVIE_SETS_CTE}, members AS (
    SELECT user_id, n_movies, unnest(movie_ids) AS movie_id FROM sets
), twins AS (
    SELECT a.user_id AS user1, b.user_id AS user2, count(*) AS n_common,
        a.n_movies + b.n_movies - n_common AS n_union, n_common / n_union AS jaccard
    FROM members a JOIN members b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id, a.n_movies, b.n_movies
    HAVING jaccard >= 0.5
), twin_of AS (
    SELECT user1 AS user_id, user2 AS twin_id, jaccard FROM twins
    UNION ALL SELECT user2, user1, jaccard FROM twins
)"""

FIELDS_CTE = r"""fields AS (
    SELECT line_id, file_name,
        [trim(field, ' "' || chr(13)) FOR field IN string_split(raw_line, ',')] AS f
    FROM rating_lines
), typed AS (
    SELECT line_id, file_name, f,
        if(regexp_full_match(f[1], '[+-]?[0-9]+'), try_cast(f[1] AS BIGINT), NULL) AS user_id,
        if(regexp_full_match(f[2], '[+-]?[0-9]+'), try_cast(f[2] AS BIGINT), NULL) AS movie_id,
        if(regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?'), try_cast(f[3] AS DOUBLE), NULL) AS rating,
        if(regexp_full_match(f[4], '[+-]?[0-9]+'), try_cast(f[4] AS BIGINT), NULL) AS ts
    FROM fields
), accepted AS (
    SELECT * FROM typed
    WHERE len(f) = 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
      AND rating BETWEEN 0.5 AND 5
)"""

RATING_EVENTS_CTE = (
    "rated AS (SELECT DISTINCT * FROM rating_feed WHERE event_kind = 'rate')"
)

RECENT_EVENTS_CTE = f"""{RATING_EVENTS_CTE}, recent AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY ts DESC, movie_id DESC, event_id DESC) AS pos
    FROM rated WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND ts IS NOT NULL
    QUALIFY pos <= 100
)"""
