"""Reusable subqueries and expressions for the DuckDB queries."""

_INTEGER_FIELDS = ", ".join(
    f"if(regexp_full_match(f[{index}], '[+-]?[0-9]+'), try_cast(f[{index}] AS {sql_type}), NULL)"
    f" AS {name}"
    for index, name, sql_type in (
        (1, "posting_type", "INTEGER"),
        (2, "id", "BIGINT"),
        (3, "accepted_answer", "BIGINT"),
        (4, "parent_id", "BIGINT"),
        (5, "score", "INTEGER"),
    )
)

CLASSIFIED_LINES_SQL = f"""(
    SELECT * EXCLUDE (f),
           CASE WHEN len(f) < 5 THEN 'too_few_fields'
                WHEN posting_type IS NULL THEN 'bad_posting_type'
                WHEN id IS NULL THEN 'bad_id'
                WHEN accepted_answer IS NULL AND f[3] <> '' THEN 'bad_accepted_answer'
                WHEN parent_id IS NULL AND f[4] <> '' THEN 'bad_parent_id'
                WHEN score IS NULL THEN 'bad_score' END AS reason
    FROM (SELECT *, {_INTEGER_FIELDS}, f[6] AS tag
          FROM (SELECT *, string_split(rtrim(value, ','), ',') AS f FROM posting_lines)))"""

PARSED_POSTINGS = f"""(
    SELECT posting_type, id, accepted_answer, parent_id, score, tag
    FROM {CLASSIFIED_LINES_SQL} WHERE reason IS NULL)"""

DISTINCT_ANSWERS_SQL = """(
    SELECT parent_id AS question_id, id AS answer_id, max(score) AS answer_score
    FROM postings WHERE posting_type = 2 GROUP BY ALL)"""

LATEST_CHANGES_SQL = """(
    SELECT * FROM posting_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)"""

MERGED_POSTINGS = f"""(
    SELECT id, posting_type, accepted_answer, parent_id, score, tag
    FROM postings WHERE id NOT IN (SELECT id FROM posting_feed)
    UNION ALL
    SELECT id, posting_type, accepted_answer, parent_id, score, tag
    FROM {LATEST_CHANGES_SQL} WHERE change_kind <> 'delete')"""

POINTS_WITH_LANGUAGE_SQL = (
    "(SELECT * FROM points JOIN languages ON lang_index = x // 50000)"
)

SQUARED_DISTANCE_SQL = "(x - cx)::HUGEINT * (x - cx) + (y - cy)::HUGEINT * (y - cy)"
MANHATTAN_DISTANCE_SQL = "abs(x - cx) + abs(y - cy)"


def questions(postings: str = "postings") -> str:
    """Deduplicate questions by id and add the highest answer score (null if unanswered).

    Keeps the first row ordered by tag, score and accepted answer, with nulls first.
    """
    return f"""(
    SELECT id AS question_id, tag, score AS question_score, accepted_answer, high_score
    FROM (SELECT * FROM {postings} WHERE posting_type = 1
          QUALIFY row_number() OVER (
              PARTITION BY id ORDER BY tag NULLS FIRST, score, accepted_answer NULLS FIRST) = 1)
    LEFT JOIN (SELECT parent_id AS id, greatest(max(score), 0)::BIGINT AS high_score
               FROM {postings} WHERE posting_type = 2 GROUP BY ALL) USING (id))"""


def select_question_points(postings: str = "postings") -> str:
    """Select answered questions tagged with a known language and add their coordinates."""
    return f"""(
    SELECT *, lang_index * 50000 AS x, high_score AS y
    FROM {questions(postings)} JOIN languages ON lang = tag WHERE high_score IS NOT NULL)"""


def centres(pattern: str) -> str:
    """Select stored centres whose set name matches a glob pattern. Each set is one ``run``."""
    return f"(SELECT set_name AS run, cluster_id, cx, cy FROM centroids WHERE run GLOB '{pattern}')"


def cross_join_runs(points: str, runs: str) -> str:
    """Cross join the points with the distinct run names."""
    return f"(SELECT *, unnest((SELECT list(DISTINCT run) FROM {runs})) AS run FROM {points})"


def assign_nearest_per_run(
    points: str, runs: str, distance: str = SQUARED_DISTANCE_SQL
) -> str:
    """Assign each point to the nearest centre in its ``run`` and include the distance."""
    return f"""(
    WITH placed AS (FROM {points})
    SELECT * FROM placed JOIN (
        SELECT *, {distance} AS distance
        FROM (SELECT DISTINCT run, x, y FROM placed) JOIN {runs} USING (run)
        QUALIFY row_number() OVER (PARTITION BY run, x, y ORDER BY distance, cluster_id) = 1
    ) USING (run, x, y))"""


def nearest(points: str, runs: str) -> str:
    """Assign each point to its nearest centre in every run."""
    return assign_nearest_per_run(cross_join_runs(points, runs), runs)


def select_fit_iterations(
    points: str, initial_centres: str, medians: bool = False
) -> str:
    """Select all fit iterations per ``run``, using the default tolerance and iteration limit."""
    distance = MANHATTAN_DISTANCE_SQL if medians else SQUARED_DISTANCE_SQL
    new_x, new_y = (
        f"trunc(median({c}))" if medians else f"sum({c}) // count(*)" for c in "xy"
    )
    return f"""(
    WITH RECURSIVE members AS MATERIALIZED (SELECT run, question_id, x, y FROM {points}),
    steps AS (
        SELECT run, 0 AS iteration, cluster_id, cx AS old_cx, cy AS old_cy, cx, cy,
               0::DOUBLE AS move, 'infinity'::DOUBLE AS shift
        FROM {initial_centres}
        UNION ALL
        SELECT run, iteration + 1, cluster_id, cx, cy, x, y,
               {SQUARED_DISTANCE_SQL}, sum({SQUARED_DISTANCE_SQL}) OVER (PARTITION BY run)
        FROM (SELECT *, coalesce(new_x, cx)::BIGINT AS x, coalesce(new_y, cy)::BIGINT AS y
              FROM steps LEFT JOIN (
                  SELECT run, cluster_id, {new_x} AS new_x, {new_y} AS new_y
                  FROM {assign_nearest_per_run("members", "steps", distance)}
                  GROUP BY ALL) USING (run, cluster_id)
              WHERE shift >= 20 AND iteration < 120))
    SELECT * FROM steps WHERE iteration > 0)"""


def select_fitted_centres(
    points: str, initial_centres: str, medians: bool = False
) -> str:
    """Select each run's centres from the final iteration of ``select_fit_iterations``."""
    return f"""(
    SELECT run, cluster_id, cx, cy, iteration AS rounds, shift
    FROM {select_fit_iterations(points, initial_centres, medians)}
    QUALIFY iteration = max(iteration) OVER (PARTITION BY run))"""


def fit_from_stored_centres(points: str, pattern: str) -> str:
    """Fit centres to all points, initialising from each stored set matching a glob pattern."""
    return select_fitted_centres(
        cross_join_runs(points, centres(pattern)), centres(pattern)
    )


def summarise_clusters(labelled: str) -> str:
    """Summarise and rank clusters from points labelled with a cluster id and language."""
    return f"""(
    SELECT cluster_id, count(*) AS cluster_size, arg_max(lang, (peers, -lang_index)) AS lang,
           100 * max(peers) / count(*) AS lang_percent_exact,
           (max(peers) // count(*) * 100)::DOUBLE AS lang_percent,
           trunc(median(y))::BIGINT AS median_score,
           row_number() OVER (ORDER BY trunc(median(y)), cluster_id)::INTEGER AS position
    FROM (SELECT *, count(*) OVER (PARTITION BY cluster_id, lang) AS peers FROM {labelled})
    GROUP BY cluster_id)"""


def report(labelled: str) -> str:
    """Format the cluster summary of the labelled points as numbered report lines."""
    return f"""(
    SELECT 1 AS line_no, 'Resulting clusters:' AS line
    UNION ALL SELECT 2, '  Score  Dominant language (%percent)  Questions'
    UNION ALL SELECT 3, repeat('=', 48)
    UNION ALL
    SELECT position + 3,
           printf('%7d  %-17s (%-5.1f%%)      %7d', median_score, lang, lang_percent, cluster_size)
    FROM {summarise_clusters(labelled)})"""
