"""Shared SQL fragments for the DuckDB reference queries that define expected results."""

_TRIM_PATTERN = r"'^[\x00-\x20]+|[\x00-\x20]+$'"

VALID_POINTS = "(FROM points WHERE abs(x) < 1e100 AND abs(y) < 1e100)"
X = "coalesce(x, 'NaN'::DOUBLE)"
Y = "coalesce(y, 'NaN'::DOUBLE)"


def pieces(delimiter: str) -> str:
    """Build an expression that splits `line_text` into non-empty lowercase tokens."""
    return f"list_filter(string_split(lower(line_text), '{delimiter}'), lambda piece: piece <> '')"


def trimmed(word_expr: str) -> str:
    """Build an expression that strips leading and trailing spaces and control characters."""
    return f"regexp_replace({word_expr}, {_TRIM_PATTERN}, '', 'g')"


def explode_words(lines: str, delimiter: str = " ", *, trim: bool = False) -> str:
    """Build a subquery that explodes `lines` into one row per `word`."""
    word_expr = f"unnest({pieces(delimiter)})"
    return (
        f"(SELECT *, {trimmed(word_expr) if trim else word_expr} AS word FROM {lines})"
    )


def explode_lines(files: str) -> str:
    """Build a subquery that explodes each `file_text` in `files` into one row per `line_text`."""
    return rf"""(
        SELECT *, regexp_replace(
            unnest(string_split(regexp_replace(file_text, '\n$', ''), chr(10))), '\r$', ''
        ) AS line_text
        FROM {files} WHERE file_text <> ''
    )"""


def utc(timestamp_expr: str) -> str:
    """Build an expression that converts a timestamp to timezone-naive UTC."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def window_start(timestamp_expr: str = "arrived_at", seconds: int = 5) -> str:
    """Build an expression for the start of a timestamp's epoch-aligned tumbling window."""
    return f"time_bucket(INTERVAL {seconds} SECOND, {utc(timestamp_expr)}, TIMESTAMP '1970-01-01')"


def listed(list_name: str) -> str:
    """Build a subquery for the lowercased, non-null words of a manually maintained list."""
    return f"(SELECT lower(word) FROM word_lists WHERE list_name = '{list_name}' AND word NOTNULL)"


def centre_set(set_name: str) -> str:
    """Build a subquery for a named set of centres."""
    return f"(SELECT id, x, y FROM centroids WHERE set_name = '{set_name}')"


def distance(left: str = "p", right: str = "c") -> str:
    """Build an expression for the Euclidean distance between two rows with `x` and `y` columns."""
    return f"sqrt(({left}.x - {right}.x) * ({left}.x - {right}.x) + ({left}.y - {right}.y) * ({left}.y - {right}.y))"


def assign_clusters(points: str, centres: str, group: str | None = None) -> str:
    """Build a subquery adding each point's `cluster_id` and `distance`, optionally per `group`."""
    group_filter = f"WHERE c.{group} IS NOT DISTINCT FROM p.{group}" if group else ""
    return f"""(
        SELECT * EXCLUDE (centres, distances),
            CASE WHEN isfinite(list_min(distances)) THEN list_min(distances) END AS distance,
            CASE WHEN distance IS NULL THEN -1
                ELSE centres[list_position(distances, distance)].id END AS cluster_id
        FROM (
            SELECT *, list_transform(centres, lambda c: {distance()}) AS distances
            FROM (
                SELECT *, (
                    SELECT list(struct_pack(c.id, c.x, c.y) ORDER BY c.id) FROM {centres} c {group_filter}
                ) AS centres
                FROM {points} p
            ) p
        )
    )"""


def assigned_points(set_name: str) -> str:
    """Build a subquery of assignments to a named centre set, excluding unassigned points."""
    return f"(FROM {assign_clusters('points', centre_set(set_name))} WHERE distance NOTNULL)"


def with_second_nearest(set_name: str) -> str:
    """Build a subquery of each point's two nearest centres in a set and their distance margin."""
    centres = centre_set(set_name)
    return f"""(
        SELECT point_id, cluster_id, c.id AS second_id, {distance()} - distance AS margin
        FROM {assign_clusters("points", centres)} p
        LEFT JOIN {centres} c ON c.id <> cluster_id AND isfinite({distance()})
        QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY {distance()}, c.id) = 1
    )"""


def kmeans_ctes(
    points: str, initial_centres: str, iterations: int = 10, group: str | None = None
) -> str:
    """Build a WITH clause of `fitted_points` and `centres_<n>`, the centres after n iterations."""
    ctes = [
        f"fitted_points AS MATERIALIZED (FROM {points})",
        f"centres_0 AS (FROM {initial_centres})",
    ]
    ctes += [f"""centres_{iteration + 1} AS MATERIALIZED (
            SELECT {f"{group}," if group else ""} cluster_id AS id,
                sum({X}) / count(*) AS x, sum({Y}) / count(*) AS y, count(*) AS n
            FROM {assign_clusters("fitted_points", f"centres_{iteration}", group)} GROUP BY ALL
        )""" for iteration in range(iterations)]
    return "WITH " + ",\n".join(ctes)
