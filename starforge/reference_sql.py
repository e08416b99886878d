"""Reference SQL for the jobs, written for DuckDB over views named like the source tables.

Each constant states in plain SQL what the job of the same name returns; the tests run it
next to the Spark job and compare the rows. Shared building blocks are CTE fragments that
the constants combine. Modes are spelled ``GROUP BY v ORDER BY count(*) DESC, v LIMIT 1``
over non-NULL values, and the reporting date is 2024-06-15.
"""

from __future__ import annotations


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _mode(table: str, column: str, extra: str = "") -> str:
    return (
        f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL {extra} "
        f"GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"
    )


def _completed_years(d: str, as_of: str) -> str:
    """Whole years from d to as_of, negative whole years when d is later."""
    a = f"DATE '{as_of}'"
    return (
        f"CAST(CASE WHEN {d} IS NULL THEN NULL WHEN {d} <= {a} THEN "
        f"year({a}) - year({d}) - CASE WHEN month({a}) * 100 + day({a}) < "
        f"month({d}) * 100 + day({d}) THEN 1 ELSE 0 END "
        f"ELSE -(year({d}) - year({a}) - CASE WHEN month({d}) * 100 + day({d}) < "
        f"month({a}) * 100 + day({a}) THEN 1 ELSE 0 END) END AS INT)"
    )


def _age_group(d: str, as_of_year: int) -> str:
    diff = f"({as_of_year} - year({d}))"
    return (
        f"CASE WHEN {diff} < 18 THEN 'Under 18' WHEN {diff} < 25 THEN '18-24' "
        f"WHEN {diff} < 35 THEN '25-34' WHEN {diff} < 50 THEN '35-49' ELSE '50+' END"
    )


# Staging ------------------------------------------------------------------------------
PLAN_PICK_CTE = """plan_pick AS (
  SELECT DISTINCT s.user_id, s.subscription_id, s.plan_id
  FROM subscriptions s
  JOIN (SELECT user_id, min(subscription_id) AS sid FROM subscriptions
        WHERE subscription_id IS NOT NULL GROUP BY user_id) f
    ON f.user_id = s.user_id AND f.sid = s.subscription_id
)"""

STAGE_MEMBER_CTE = """stage_member AS (
  SELECT m.user_id, m.email, m.dob, m.gender, m.country, m.state, m.joined_date,
         m.is_subscribed,
         CASE WHEN m.is_subscribed THEN sp.plan_name ELSE '' END AS plan_name
  FROM members m
  LEFT JOIN plan_pick pp ON pp.user_id = m.user_id
  LEFT JOIN subscription_plans sp ON sp.plan_id = pp.plan_id
)"""

GENRE_ARRAY_CTE = """genre_array AS (
  SELECT p.film_id, list(trim(g.genre_name, '"') ORDER BY p.genre_id) AS genre_name,
         CAST(count(*) AS INT) AS genre_count
  FROM (SELECT DISTINCT film_id, genre_id FROM film_genres) p
  JOIN genres g ON g.genre_id = p.genre_id
  GROUP BY p.film_id
)"""

STAGE_FILM_CTE = """stage_film AS (
  SELECT f.film_id, f.name, f.original_language, f.director, f.runtime,
         CAST(year(f.release_date) AS INT) AS release_year, f.top250pos, f.popularity,
         s.name AS studio_name, ga.genre_name
  FROM films f
  JOIN studios s ON s.studio_id = f.studio_id
  JOIN genre_array ga ON ga.film_id = f.film_id
)"""

RANKED_CTE = """ranked AS (
  SELECT c.film_id, c.person_id, c.role, p.name, p.gender,
         CAST(row_number() OVER (PARTITION BY c.film_id ORDER BY c.role, c.person_id) AS INT)
           AS credit_rank
  FROM credits c JOIN people p ON p.person_id = c.person_id
  WHERE c.role IN ('Lead Actor', 'Lead Actress', 'Supporting Actor', 'Supporting Actress')
)"""

STAGE_CAST_CTE = """stage_cast AS (
  SELECT film_id AS cast_id,
         max(CASE WHEN credit_rank = 1 THEN name END) AS actor1_name,
         max(CASE WHEN credit_rank = 1 THEN gender END) AS actor1_gender,
         max(CASE WHEN credit_rank = 2 THEN name END) AS actor2_name,
         max(CASE WHEN credit_rank = 2 THEN gender END) AS actor2_gender
  FROM ranked WHERE credit_rank <= 2
  GROUP BY film_id HAVING count(*) = 2
)"""

STAGE_WATCHED_CTE = """stage_watched AS (
  SELECT DISTINCT diary_entry_id, rewatch, liked FROM diary_entries
)"""

STAGE_DATE_CTE = """stage_date AS (
  SELECT CAST(row_number() OVER (ORDER BY date) AS BIGINT) AS date_id,
         CAST(day(date) AS INT) AS day, rpad(strftime(date, '%B'), 9, ' ') AS month,
         CAST(year(date) AS INT) AS year, CAST(week(date) AS INT) AS week,
         CAST(quarter(date) AS INT) AS quarter, date
  FROM (SELECT DISTINCT watch_date AS date FROM watch_log WHERE watch_date IS NOT NULL) d
)"""

STAGE_MEMBER = _with(PLAN_PICK_CTE, STAGE_MEMBER_CTE) + "SELECT * FROM stage_member"

MEMBER_PLAN_PICK = _with(PLAN_PICK_CTE) + """SELECT m.user_id, pp.subscription_id, pp.plan_id,
  sp.plan_name, coalesce(c.n, 0) AS subscriptions_count
FROM members m
LEFT JOIN plan_pick pp ON pp.user_id = m.user_id
LEFT JOIN subscription_plans sp ON sp.plan_id = pp.plan_id
LEFT JOIN (SELECT user_id, count(*) AS n FROM subscriptions GROUP BY user_id) c
  ON c.user_id = m.user_id"""

FILM_GENRE_ARRAY = _with(GENRE_ARRAY_CTE) + "SELECT * FROM genre_array"
STAGE_FILM = _with(GENRE_ARRAY_CTE, STAGE_FILM_CTE) + "SELECT * FROM stage_film"
RANK_ACTING_CREDITS = _with(RANKED_CTE) + "SELECT * FROM ranked"
STAGE_CAST = _with(RANKED_CTE, STAGE_CAST_CTE) + "SELECT * FROM stage_cast"
STAGE_WATCHED = _with(STAGE_WATCHED_CTE) + "SELECT * FROM stage_watched"
STAGE_DATE = _with(STAGE_DATE_CTE) + "SELECT * FROM stage_date"

RUNTIME_CATEGORY = """SELECT film_id, runtime,
  CASE WHEN runtime IS NULL THEN 'Unknown' WHEN runtime < 60 THEN 'Short'
       WHEN runtime < 120 THEN 'Feature' ELSE 'Long' END AS runtime_category
FROM films"""

AGE_GROUP = f"SELECT user_id, dob, {_age_group('dob', 2024)} AS age_group FROM members"

MEMBER_AGE = f"SELECT user_id, {_completed_years('dob', '2024-06-15')} AS age FROM members"

WOMEN_LED = _with(RANKED_CTE, STAGE_CAST_CTE) + """SELECT cast_id,
  coalesce(actor1_gender = 'Female' AND actor2_gender = 'Female', false) AS women_led
FROM stage_cast"""

IMPUTE_MARKER_MODE_GENDER = f"""WITH m AS (SELECT {_mode('people', 'gender', "AND gender <> 'Unknown'")} AS v)
SELECT p.person_id,
  CASE WHEN m.v IS NOT NULL AND (p.gender IS NULL OR p.gender = 'Unknown') THEN m.v
       ELSE p.gender END AS gender,
  coalesce(m.v IS NOT NULL AND (p.gender IS NULL OR p.gender = 'Unknown'), false) AS imputed
FROM people p CROSS JOIN m"""

HARMONISE_GENDER_BY_NAME = """SELECT person_id, name, gender,
  gender IS DISTINCT FROM stored AS changed
FROM (
  SELECT person_id, name, gender AS stored,
    CASE WHEN name IS NULL OR name = 'Unknown' THEN gender
         ELSE first_value(gender) OVER (PARTITION BY name ORDER BY person_id) END AS gender
  FROM people
) h"""

# Cleaned dimensions -------------------------------------------------------------------
DIM_MEMBER_CTE = f"""dim_member AS (
  SELECT user_id, coalesce(email, 'Unknown') AS email,
    coalesce(dob, DATE '1979-09-26') AS dob,
    coalesce(gender, {_mode('stage_member', 'gender')}) AS gender,
    coalesce(country, {_mode('stage_member', 'country')}) AS country,
    coalesce(state, {_mode('stage_member', 'state')}) AS state,
    coalesce(joined_date, DATE '2014-06-04') AS joined_date,
    coalesce(is_subscribed, {_mode('stage_member', 'is_subscribed')}) AS is_subscribed,
    coalesce(plan_name, {_mode('stage_member', 'plan_name')}) AS plan_name,
    {_age_group("coalesce(dob, DATE '1979-09-26')", 2024)} AS age_group
  FROM stage_member
)"""

MEDIANS_CTE = """film_medians AS (
  SELECT
    (SELECT CAST(trunc((min(v) + max(v)) / 2.0) AS INT) FROM (
       SELECT runtime AS v, row_number() OVER (ORDER BY runtime) AS rn, count(*) OVER () AS n
       FROM stage_film WHERE runtime IS NOT NULL) r
     WHERE rn IN ((n + 1) // 2, (n + 2) // 2)) AS runtime,
    (SELECT CAST(CAST(min(v) + max(v) AS DECIMAL(20, 6)) * CAST(0.5 AS DECIMAL(2, 1))
                 AS DECIMAL(18, 6)) FROM (
       SELECT popularity AS v, row_number() OVER (ORDER BY popularity) AS rn,
              count(*) OVER () AS n
       FROM stage_film WHERE popularity IS NOT NULL) p
     WHERE rn IN ((n + 1) // 2, (n + 2) // 2)) AS popularity
)"""

DIM_FILM_CTE = f"""dim_film AS (
  SELECT film_id, coalesce(name, 'Unknown') AS name,
    coalesce(original_language, {_mode('stage_film', 'original_language')}) AS original_language,
    coalesce(director, 'Unknown') AS director,
    coalesce(f.runtime, fm.runtime) AS runtime,
    CASE WHEN coalesce(f.runtime, fm.runtime) IS NULL THEN 'Unknown'
         WHEN coalesce(f.runtime, fm.runtime) < 60 THEN 'Short'
         WHEN coalesce(f.runtime, fm.runtime) < 120 THEN 'Feature' ELSE 'Long' END
      AS runtime_category,
    coalesce(release_year, {_mode('stage_film', 'release_year')}) AS release_year,
    coalesce(top250pos, 0) AS top250pos,
    coalesce(f.popularity, fm.popularity) AS popularity,
    coalesce(studio_name, 'Unknown') AS studio_name,
    coalesce(genre_name, ['Unknown']) AS genre_name
  FROM stage_film f CROSS JOIN film_medians fm
)"""

CAST_STEPS_CTE = f"""cast_labelled AS (
  SELECT cast_id, coalesce(actor1_name, 'Unknown') AS n1, actor1_gender AS g1,
         coalesce(actor2_name, 'Unknown') AS n2, actor2_gender AS g2
  FROM stage_cast
),
cast_modes AS (
  SELECT {_mode('cast_labelled', 'g1', "AND g1 <> 'Unknown'")} AS m1,
         {_mode('cast_labelled', 'g2', "AND g2 <> 'Unknown'")} AS m2
),
cast_imputed AS (
  SELECT cast_id, n1,
    CASE WHEN (g1 IS NULL OR g1 = 'Unknown') AND m1 IS NOT NULL THEN m1 ELSE g1 END AS g1,
    n2,
    CASE WHEN (g2 IS NULL OR g2 = 'Unknown') AND m2 IS NOT NULL THEN m2 ELSE g2 END AS g2
  FROM cast_labelled CROSS JOIN cast_modes
),
cast_occ AS (
  SELECT cast_id, 1 AS slot, n1 AS name, g1 AS gender FROM cast_imputed
  UNION ALL
  SELECT cast_id, 2 AS slot, n2 AS name, g2 AS gender FROM cast_imputed
)"""

DIM_CAST_CTE = """cast_harmonised AS (
  SELECT cast_id, slot, name,
    CASE WHEN name = 'Unknown' THEN gender
         ELSE first_value(gender) OVER (PARTITION BY name ORDER BY slot, cast_id) END AS gender
  FROM cast_occ
),
dim_cast AS (
  SELECT cast_id,
    max(CASE WHEN slot = 1 THEN name END) AS actor1_name,
    max(CASE WHEN slot = 1 THEN gender END) AS actor1_gender,
    max(CASE WHEN slot = 2 THEN name END) AS actor2_name,
    max(CASE WHEN slot = 2 THEN gender END) AS actor2_gender,
    coalesce(max(CASE WHEN slot = 1 THEN gender END) = 'Female'
             AND max(CASE WHEN slot = 2 THEN gender END) = 'Female', false) AS women_led
  FROM cast_harmonised GROUP BY cast_id
)"""

DIM_WATCHED_CTE = f"""dim_watched AS (
  SELECT diary_entry_id,
    coalesce(rewatch, {_mode('stage_watched', 'rewatch')}) AS rewatch,
    coalesce(liked, {_mode('stage_watched', 'liked')}) AS liked
  FROM stage_watched
)"""

FACT_CTE = """entries AS (SELECT DISTINCT * FROM diary_entries),
fact_diary AS (
  SELECT e.diary_entry_id, e.user_id, e.film_id, e.film_id AS cast_id, d.date_id, e.rating
  FROM entries e
  JOIN stage_member m ON m.user_id = e.user_id
  JOIN stage_date d ON d.date = e.watched_date
  WHERE e.film_id IS NOT NULL
)"""

SNAPSHOT_SELECT = f"""SELECT f.user_id, m.email, m.dob, m.gender, m.country, m.state,
    m.joined_date, m.is_subscribed, m.plan_name, m.age_group,
    f.film_id, fi.name AS film_name, fi.original_language, fi.director, fi.runtime,
    fi.runtime_category, fi.release_year, fi.top250pos, fi.popularity, fi.studio_name,
    fi.genre_name,
    f.cast_id, c.actor1_name, c.actor1_gender, c.actor2_name, c.actor2_gender, c.women_led,
    f.diary_entry_id, w.rewatch, w.liked,
    f.date_id, d.day, d.month, d.year, d.week, d.quarter, d.date,
    {_completed_years('m.dob', '{AS_OF}')} AS age,
    f.rating
  FROM fact_diary f
  JOIN dim_member m ON m.user_id = f.user_id
  JOIN dim_film fi ON fi.film_id = f.film_id
  JOIN dim_cast c ON c.cast_id = f.cast_id
  JOIN dim_watched w ON w.diary_entry_id = f.diary_entry_id
  JOIN stage_date d ON d.date_id = f.date_id"""

STAR_CTES = [
    PLAN_PICK_CTE, STAGE_MEMBER_CTE, GENRE_ARRAY_CTE, STAGE_FILM_CTE, RANKED_CTE,
    STAGE_CAST_CTE, STAGE_WATCHED_CTE, STAGE_DATE_CTE, DIM_MEMBER_CTE, MEDIANS_CTE,
    DIM_FILM_CTE, CAST_STEPS_CTE, DIM_CAST_CTE, DIM_WATCHED_CTE, FACT_CTE,
]
SNAPSHOT_CTE = "snapshot AS (\n" + SNAPSHOT_SELECT.replace("{AS_OF}", "2024-06-15") + "\n)"
STAR = _with(*STAR_CTES, SNAPSHOT_CTE)

DIM_MEMBER = STAR + "SELECT * FROM dim_member"
DIM_FILM = STAR + "SELECT * FROM dim_film"
DIM_CAST = STAR + "SELECT * FROM dim_cast"
DIM_WATCHED = STAR + "SELECT * FROM dim_watched"
DIM_DATE = STAR + "SELECT * FROM stage_date"
FACT_DIARY = STAR + "SELECT * FROM fact_diary"
SNAPSHOT = STAR + "SELECT * FROM snapshot"

NAME_GENDER_CONFLICTS = STAR + """SELECT name,
  string_agg(DISTINCT gender, '|' ORDER BY gender) AS genders, count(*) AS occurrences
FROM cast_occ WHERE name <> 'Unknown'
GROUP BY name HAVING count(DISTINCT gender) >= 2"""

SNAPSHOT_CSV_EXPORT = STAR + """SELECT
  CAST(user_id AS VARCHAR) AS user_id, email, CAST(dob AS VARCHAR) AS dob, gender, country,
  state, CAST(joined_date AS VARCHAR) AS joined_date,
  CAST(is_subscribed AS VARCHAR) AS is_subscribed, plan_name, age_group,
  CAST(film_id AS VARCHAR) AS film_id, film_name, original_language, director,
  CAST(runtime AS VARCHAR) AS runtime, runtime_category,
  CAST(release_year AS VARCHAR) AS release_year, CAST(top250pos AS VARCHAR) AS top250pos,
  CAST(popularity AS VARCHAR) AS popularity, studio_name,
  CAST(to_json(genre_name) AS VARCHAR) AS genre_name,
  CAST(cast_id AS VARCHAR) AS cast_id, actor1_name, actor1_gender, actor2_name,
  actor2_gender, CAST(women_led AS VARCHAR) AS women_led,
  CAST(diary_entry_id AS VARCHAR) AS diary_entry_id, CAST(rewatch AS VARCHAR) AS rewatch,
  CAST(liked AS VARCHAR) AS liked, CAST(date_id AS VARCHAR) AS date_id,
  CAST(day AS VARCHAR) AS day, month, CAST(year AS VARCHAR) AS year,
  CAST(week AS VARCHAR) AS week, CAST(quarter AS VARCHAR) AS quarter,
  CAST(date AS VARCHAR) AS date, CAST(age AS VARCHAR) AS age, CAST(rating AS VARCHAR) AS rating
FROM snapshot"""

# Reconciliation -----------------------------------------------------------------------
DIARY_FACT_RECONCILIATION = STAR + """SELECT e.diary_entry_id,
  CASE WHEN e.user_id IS NULL THEN 'null_member'
       WHEN m.user_id IS NULL THEN 'unknown_member'
       WHEN e.watched_date IS NULL THEN 'null_date'
       WHEN d.date IS NULL THEN 'unknown_date'
       ELSE 'null_film' END AS reason
FROM entries e
LEFT JOIN stage_member m ON m.user_id = e.user_id
LEFT JOIN stage_date d ON d.date = e.watched_date
WHERE m.user_id IS NULL OR d.date IS NULL OR e.film_id IS NULL"""

SNAPSHOT_RECONCILIATION = STAR + """SELECT diary_entry_id, missing FROM (
  SELECT f.diary_entry_id, concat_ws(',',
    CASE WHEN m.user_id IS NULL THEN 'member' END,
    CASE WHEN fi.film_id IS NULL THEN 'film' END,
    CASE WHEN c.cast_id IS NULL THEN 'cast' END,
    CASE WHEN w.diary_entry_id IS NULL THEN 'watched' END,
    CASE WHEN d.date_id IS NULL THEN 'date' END) AS missing
  FROM fact_diary f
  LEFT JOIN dim_member m ON m.user_id = f.user_id
  LEFT JOIN dim_film fi ON fi.film_id = f.film_id
  LEFT JOIN dim_cast c ON c.cast_id = f.cast_id
  LEFT JOIN dim_watched w ON w.diary_entry_id = f.diary_entry_id
  LEFT JOIN stage_date d ON d.date_id = f.date_id
) r WHERE missing <> ''"""

_FACT_REQUIRED = ["user_id", "film_id", "cast_id", "date_id"]
_SNAPSHOT_REQUIRED = [
    "user_id", "runtime_category", "popularity", "studio_name", "cast_id", "actor1_name",
    "actor1_gender", "actor2_name", "actor2_gender", "women_led", "rewatch", "liked",
    "date_id", "day", "month", "year", "week", "quarter", "date", "age",
]


def _null_rows(table: str, source: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, diary_entry_id, '{c}' AS column_name "
        f"FROM {source} WHERE {c} IS NULL"
        for c in columns
    )


NOT_NULL_VIOLATIONS = _with(*STAR_CTES, SNAPSHOT_CTE, """qualified AS (
  SELECT e.diary_entry_id, e.user_id, e.film_id, e.film_id AS cast_id, d.date_id
  FROM entries e
  JOIN stage_member m ON m.user_id = e.user_id
  JOIN stage_date d ON d.date = e.watched_date
)""") + (
    _null_rows("fact_diary", "qualified", _FACT_REQUIRED) + "\nUNION ALL\n"
    + _null_rows("snapshot", "snapshot", _SNAPSHOT_REQUIRED)
)

# Reports ------------------------------------------------------------------------------
_AVG = "avg(CAST(rating AS DOUBLE)) AS avg_rating"

DIARY_VOLUME_BY_MONTH = STAR + f"""SELECT CAST(year(date) AS INT) AS year,
  CAST(month(date) AS INT) AS month_number, count(*) AS entries, count(rating) AS rated,
  {_AVG}, count_if(liked) / count(*) AS liked_share
FROM snapshot GROUP BY 1, 2"""

RATING_BY_RUNTIME_CATEGORY = STAR + f"""SELECT runtime_category, count(*) AS entries,
  count(DISTINCT film_id) AS films, count(rating) AS rated, {_AVG}
FROM snapshot GROUP BY 1"""

RATING_BY_AGE_GROUP = STAR + f"""SELECT age_group, count(*) AS entries,
  count(DISTINCT user_id) AS members, {_AVG}, count_if(rewatch) / count(*) AS rewatch_share
FROM snapshot GROUP BY 1"""

WOMEN_LED_SHARE_BY_YEAR = STAR + """SELECT year, count(*) AS entries,
  count_if(women_led) AS women_led_entries, count_if(women_led) / count(*) AS women_led_share,
  count(DISTINCT CASE WHEN women_led THEN film_id END) AS women_led_films
FROM snapshot GROUP BY 1"""

TOP_FILMS_BY_ENTRIES = STAR + f"""SELECT CAST(row_number() OVER (ORDER BY entries DESC, film_id)
  AS INT) AS film_rank, film_id, film_name, entries, avg_rating FROM (
  SELECT film_id, max(film_name) AS film_name, count(*) AS entries, {_AVG}
  FROM snapshot GROUP BY film_id
) t ORDER BY entries DESC, film_id LIMIT 10"""

GENRE_POPULARITY = STAR + f"""SELECT genre, count(*) AS entries,
  count(DISTINCT film_id) AS films, {_AVG}
FROM (SELECT DISTINCT diary_entry_id, unnest(genre_name) AS genre, film_id, rating
      FROM snapshot) g
WHERE genre IS NOT NULL GROUP BY genre"""

STUDIO_LEADERBOARD = STAR + f"""SELECT studio_name, count(*) AS entries,
  count(DISTINCT film_id) AS films, count(DISTINCT user_id) AS members, {_AVG}
FROM snapshot GROUP BY 1"""

MEMBER_ACTIVITY_SUMMARY = STAR + f"""SELECT user_id, count(*) AS entries,
  count(DISTINCT film_id) AS films, {_AVG},
  count_if(rewatch) / count(*) AS rewatch_share, count_if(liked) / count(*) AS liked_share,
  min(date) AS first_date, max(date) AS last_date
FROM snapshot GROUP BY 1"""

PLAN_ENGAGEMENT = STAR + """SELECT plan_name, count(DISTINCT user_id) AS members,
  count(*) AS entries, count(*) / count(DISTINCT user_id) AS entries_per_member,
  count_if(liked) / count(*) AS liked_share
FROM snapshot GROUP BY 1"""

MONTHLY_ACTIVE_MEMBERS = """SELECT CAST(year(logged_date) AS INT) AS year,
  CAST(month(logged_date) AS INT) AS month_number,
  count(DISTINCT user_id) AS active_members, count(*) AS entries
FROM (SELECT DISTINCT * FROM diary_entries) e
WHERE logged_date IS NOT NULL GROUP BY 1, 2"""

MEMBER_FAVOURITE_FILM = """WITH e AS (
  SELECT DISTINCT * FROM diary_entries WHERE user_id IS NOT NULL AND film_id IS NOT NULL
), per AS (SELECT user_id, film_id, count(*) AS entries FROM e GROUP BY 1, 2)
SELECT user_id, film_id, entries, member_entries FROM (
  SELECT user_id, film_id, entries, sum(entries) OVER (PARTITION BY user_id) AS member_entries,
    row_number() OVER (PARTITION BY user_id ORDER BY entries DESC, film_id) AS rn
  FROM per
) r WHERE rn = 1"""

FILM_MEDIAN_RATING = """SELECT film_id, median(CAST(rating AS DOUBLE)) AS median_rating,
  count(*) AS ratings
FROM (SELECT DISTINCT * FROM diary_entries) e
WHERE film_id IS NOT NULL AND rating IS NOT NULL GROUP BY film_id"""

# Constraint checks --------------------------------------------------------------------
_PK = [
    ("members", ["user_id"]), ("subscriptions", ["subscription_id"]),
    ("subscription_plans", ["plan_id"]), ("studios", ["studio_id"]), ("genres", ["genre_id"]),
    ("films", ["film_id"]), ("film_genres", ["film_id", "genre_id"]),
    ("people", ["person_id"]), ("credits", ["film_id", "person_id", "role"]),
    ("reviews", ["review_id"]), ("diary_entries", ["diary_entry_id"]),
    ("watch_log", ["watched_id"]),
]


def _pk_sql(table: str, key: list[str]) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in key)
    all_set = " AND ".join(f"{k} IS NOT NULL" for k in key)
    text = " || '|' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
    cols = ", ".join(key)
    return (
        f"SELECT '{table}' AS table_name, 'null_key' AS problem, CAST(NULL AS VARCHAR) AS key_value,"
        f" count(*) AS rows FROM {table} WHERE {any_null} HAVING count(*) > 0\n"
        f"UNION ALL\nSELECT '{table}', 'duplicate_key', {text}, count(*) FROM {table} "
        f"WHERE {all_set} GROUP BY {cols} HAVING count(*) > 1"
    )


PRIMARY_KEY_VIOLATIONS = "\nUNION ALL\n".join(_pk_sql(t, k) for t, k in _PK)

UNIQUE_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in [("members", "username"), ("members", "email"), ("genres", "genre_name"),
                 ("people", "name")]
)

_FK = [
    ("subscriptions", "user_id", "members", "user_id"),
    ("subscriptions", "plan_id", "subscription_plans", "plan_id"),
    ("films", "studio_id", "studios", "studio_id"),
    ("film_genres", "film_id", "films", "film_id"),
    ("film_genres", "genre_id", "genres", "genre_id"),
    ("credits", "film_id", "films", "film_id"),
    ("credits", "person_id", "people", "person_id"),
    ("diary_entries", "user_id", "members", "user_id"),
    ("diary_entries", "film_id", "films", "film_id"),
    ("diary_entries", "review_id", "reviews", "review_id"),
    ("watch_log", "film_id", "films", "film_id"),
    ("watch_log", "user_id", "members", "user_id"),
]

FOREIGN_KEY_ORPHANS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS child_table, '{col}' AS child_column, '{p}' AS parent_table, "
    f"CAST(c.{col} AS BIGINT) AS value, count(*) AS rows FROM {c} c "
    f"WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL) "
    f"GROUP BY c.{col}"
    for c, col, p, k in _FK
)

# Loads --------------------------------------------------------------------------------
_COUNTS = """SELECT 'dim_member' AS table_name, (SELECT count(*) FROM dim_member) AS n
UNION ALL SELECT 'dim_film', (SELECT count(*) FROM dim_film)
UNION ALL SELECT 'dim_cast', (SELECT count(*) FROM dim_cast)
UNION ALL SELECT 'dim_watched', (SELECT count(*) FROM dim_watched)
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM stage_date)
UNION ALL SELECT 'fact_diary', (SELECT count(*) FROM fact_diary)
UNION ALL SELECT 'snapshot', (SELECT count(*) FROM snapshot)"""

WAREHOUSE_RERUN_UNCHANGED = STAR + f"""SELECT table_name, n AS rows_first, n AS rows_second,
  CAST(0 AS BIGINT) AS rows_changed FROM ({_COUNTS}) c"""

WAREHOUSE_RESUME_AFTER_STOP = STAR + f"SELECT table_name, n AS rows FROM ({_COUNTS}) c"

STAGING_TABLES_WRITE = STAR + """SELECT 'stage_member' AS table_name, count(*) AS rows FROM stage_member
UNION ALL SELECT 'stage_film', count(*) FROM stage_film
UNION ALL SELECT 'stage_cast', count(*) FROM stage_cast
UNION ALL SELECT 'stage_watched', count(*) FROM stage_watched
UNION ALL SELECT 'stage_date', count(*) FROM stage_date"""


# Ingest and extracts ------------------------------------------------------------------
def _ingest_sql(table: str, key: list[str], key_may_be_null: bool) -> str:
    any_null = " OR ".join(f"{k} IS NULL" for k in key)
    cols = ", ".join(key)
    null_bad = "0" if key_may_be_null else f"count(*) FILTER (WHERE {any_null})"
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read, "
        f"(SELECT count(*) FROM {table}) - count(*) AS copies_dropped, "
        f"CAST({null_bad} + coalesce(sum(CASE WHEN NOT ({any_null}) AND n > 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS rows_quarantined, "
        f"count(*) - CAST({null_bad} + coalesce(sum(CASE WHEN NOT ({any_null}) AND n > 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS rows_kept "
        f"FROM (SELECT *, count(*) OVER (PARTITION BY {cols}) AS n FROM (SELECT DISTINCT * FROM {table}) d) c"
    )


SOURCE_INGEST_VALIDATED = "\nUNION ALL\n".join(
    _ingest_sql(t, k, t == "subscriptions") for t, k in _PK
)

JDBC_SOURCE_EXTRACT = "SELECT * FROM diary_entries"

# Streams ------------------------------------------------------------------------------
DIARY_STREAM_DEDUPE = "SELECT DISTINCT * FROM diary_entries"
DIARY_STREAM_FACT_APPEND = FACT_DIARY
DIARY_STREAM_SNAPSHOT_APPEND = STAR + """SELECT diary_entry_id, user_id, film_id, date_id,
  age_group, age, runtime_category, women_led, rating FROM snapshot"""

LOGGING_DELAY_BY_YEAR = """SELECT CAST(year(watched_date) AS INT) AS year, count(*) AS entries,
  count_if(logged_date - watched_date >= 30) AS late_entries,
  count_if(logged_date - watched_date >= 30) / count(*) AS late_share,
  count_if(logged_date - watched_date < 0) AS early_entries,
  median(CAST(logged_date - watched_date AS DOUBLE)) AS median_delay_days,
  CAST(max(logged_date - watched_date) AS INT) AS max_delay_days
FROM (SELECT DISTINCT * FROM diary_entries) e
WHERE watched_date IS NOT NULL AND logged_date IS NOT NULL GROUP BY 1"""

FILM_RATING_VS_POPULARITY = """SELECT f.film_id, f.name AS film_name,
  CAST(f.rating AS DOUBLE) AS stored_rating, CAST(f.popularity AS DOUBLE) AS popularity,
  f.top250pos, coalesce(d.entries, 0) AS entries, coalesce(d.rated, 0) AS rated,
  d.diary_avg_rating, d.diary_avg_rating - CAST(f.rating AS DOUBLE) AS rating_gap,
  coalesce(w.watch_marks, 0) AS watch_marks
FROM films f
LEFT JOIN (SELECT film_id, count(*) AS entries, count(rating) AS rated,
                  avg(CAST(rating AS DOUBLE)) AS diary_avg_rating
           FROM (SELECT DISTINCT * FROM diary_entries) e
           WHERE film_id IS NOT NULL GROUP BY film_id) d ON d.film_id = f.film_id
LEFT JOIN (SELECT film_id, count(*) AS watch_marks FROM watch_log
           WHERE film_id IS NOT NULL GROUP BY film_id) w ON w.film_id = f.film_id"""


def _audit(table: str, column: str, rule: str, value: str, source: str, missing: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
        f"{value} AS fill_value, CASE WHEN {value} IS NULL THEN 0 ELSE "
        f"(SELECT count(*) FROM {source} WHERE {missing}) END AS gaps_filled"
    )


def _mode_text(source: str, column: str, extra: str = "") -> str:
    return f"CAST({_mode(source, column, extra)} AS VARCHAR)"


_AUDIT_ROWS = [
    ("dim_member", c, "mode", _mode_text("stage_member", c), "stage_member", f"{c} IS NULL")
    for c in ["gender", "country", "state", "is_subscribed", "plan_name"]
] + [
    ("dim_member", "email", "label", "'Unknown'", "stage_member", "email IS NULL"),
    ("dim_member", "dob", "default", "'1979-09-26'", "stage_member", "dob IS NULL"),
    ("dim_member", "joined_date", "default", "'2014-06-04'", "stage_member", "joined_date IS NULL"),
    ("dim_film", "original_language", "mode", _mode_text("stage_film", "original_language"),
     "stage_film", "original_language IS NULL"),
    ("dim_film", "release_year", "mode", _mode_text("stage_film", "release_year"),
     "stage_film", "release_year IS NULL"),
    ("dim_film", "runtime", "median", "(SELECT CAST(runtime AS VARCHAR) FROM film_medians)",
     "stage_film", "runtime IS NULL"),
    ("dim_film", "popularity", "median",
     "(SELECT CAST(popularity AS VARCHAR) FROM film_medians)", "stage_film", "popularity IS NULL"),
] + [
    ("dim_film", c, "label", "'Unknown'", "stage_film", f"{c} IS NULL")
    for c in ["name", "director", "studio_name", "genre_name"]
] + [
    ("dim_film", "top250pos", "zero", "'0'", "stage_film", "top250pos IS NULL"),
    ("dim_cast", "actor1_name", "label", "'Unknown'", "stage_cast", "actor1_name IS NULL"),
    ("dim_cast", "actor2_name", "label", "'Unknown'", "stage_cast", "actor2_name IS NULL"),
] + [
    ("dim_cast", c, "mode", _mode_text("stage_cast", c, f"AND {c} <> 'Unknown'"), "stage_cast",
     f"({c} IS NULL OR {c} = 'Unknown')")
    for c in ["actor1_gender", "actor2_gender"]
] + [
    ("dim_watched", c, "mode", _mode_text("stage_watched", c), "stage_watched", f"{c} IS NULL")
    for c in ["rewatch", "liked"]
]

CLEANING_STATISTICS = STAR + "\nUNION ALL\n".join(_audit(*r) for r in _AUDIT_ROWS)

# Subscriptions and member behaviour ---------------------------------------------------
VIEWING_PLAN_IN_FORCE = """WITH e AS (
  SELECT DISTINCT diary_entry_id, user_id, watched_date FROM diary_entries),
picked AS (
  SELECT e.diary_entry_id, s.subscription_id, s.plan_id,
    row_number() OVER (PARTITION BY e.diary_entry_id ORDER BY s.subscription_id) AS n
  FROM e JOIN subscriptions s ON s.user_id = e.user_id AND s.subscription_id IS NOT NULL
    AND e.watched_date BETWEEN s.start_date AND coalesce(s.end_date, DATE '9999-12-31'))
SELECT e.diary_entry_id, e.watched_date, p.subscription_id, p.plan_id, sp.plan_name
FROM e LEFT JOIN picked p ON p.diary_entry_id = e.diary_entry_id AND p.n = 1
LEFT JOIN subscription_plans sp ON sp.plan_id = p.plan_id"""

# Day by day, up to a last day after all others; an open run reaches it.
SUBSCRIPTION_OVERLAPS = """WITH last AS (
  SELECT greatest(max(start_date), max(end_date)) + 2 AS day FROM subscriptions),
periods AS (
  SELECT DISTINCT s.* FROM subscriptions s SEMI JOIN members m ON m.user_id = s.user_id
  WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)),
days AS (
  SELECT user_id, CAST(unnest(generate_series(start_date, coalesce(end_date, last.day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM periods, last),
shared AS (
  SELECT user_id, day, count(*) AS periods,
    day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INT) AS run
  FROM days GROUP BY user_id, day HAVING count(*) >= 2)
SELECT user_id, min(shared.day) AS overlap_start,
  CASE WHEN max(shared.day) < any_value(last.day) THEN max(shared.day) END AS overlap_end,
  CASE WHEN max(shared.day) < any_value(last.day) THEN count(*) END AS days, max(periods) AS most_periods
FROM shared, last GROUP BY user_id, run"""

MEMBER_FILM_HISTORY = """WITH e AS (
  SELECT DISTINCT * FROM diary_entries WHERE user_id IS NOT NULL AND film_id IS NOT NULL),
d AS (
  SELECT user_id, film_id, count(*) AS n, min(watched_date) AS low, max(watched_date) AS high
  FROM e GROUP BY user_id, film_id),
r AS (
  SELECT user_id, film_id, rating FROM e WHERE rating IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY user_id, film_id ORDER BY watched_date DESC NULLS LAST, diary_entry_id DESC) = 1),
w AS (
  SELECT user_id, film_id, count(*) AS n, min(watch_date) AS low, max(watch_date) AS high
  FROM watch_log WHERE user_id IS NOT NULL AND film_id IS NOT NULL GROUP BY user_id, film_id)
SELECT user_id, film_id, coalesce(d.n, 0) AS diary_entries, coalesce(w.n, 0) AS watch_marks,
  least(d.low, w.low) AS first_date, greatest(d.high, w.high) AS last_date, r.rating AS last_rating
FROM d FULL JOIN w USING (user_id, film_id) LEFT JOIN r USING (user_id, film_id)"""

MEMBER_RETENTION_COHORTS = """WITH m AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', logged_date) AS DATE) AS month
  FROM diary_entries WHERE user_id IS NOT NULL AND logged_date IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since,
  cohort_size, count(*) AS active_members, count(*) / cohort_size AS retained_share
FROM m JOIN c USING (user_id) JOIN s USING (cohort_month)
GROUP BY cohort_month, month, cohort_size"""

# Month by month, with every period looked up in each.
SUBSCRIPTION_MONTHLY_REVENUE = """WITH s AS (
  SELECT DISTINCT * FROM subscriptions
  WHERE user_id IS NOT NULL AND start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(start_date)), DATE '2024-06-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM s),
held AS (
  SELECT plan_id, month, user_id, count(*) AS n
  FROM s JOIN months ON month BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
  GROUP BY plan_id, month, user_id),
moves AS (
  SELECT coalesce(a.plan_id, b.plan_id) AS plan_id,
    coalesce(a.month, CAST(b.month + INTERVAL 1 MONTH AS DATE)) AS month,
    count(a.user_id) AS subscribers, sum(a.n) AS n,
    count_if(b.user_id IS NULL) AS gained, count_if(a.user_id IS NULL) AS lost
  FROM held a FULL JOIN held b ON b.plan_id = a.plan_id AND b.user_id = a.user_id
    AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
  GROUP BY 1, 2),
first AS (SELECT plan_id, min(month) AS month FROM held GROUP BY plan_id)
SELECT p.plan_id, m.month, p.plan_name, coalesce(v.subscribers, 0) AS subscribers,
  CAST(p.price * coalesce(v.n, 0) AS DECIMAL(20, 2)) AS revenue,
  coalesce(v.gained, 0) AS gained, coalesce(v.lost, 0) AS lost
FROM subscription_plans p JOIN first f ON f.plan_id = p.plan_id JOIN months m ON m.month >= f.month
LEFT JOIN moves v ON v.plan_id = p.plan_id AND v.month = m.month"""

MEMBER_YEAR_IN_REVIEW = STAR.rstrip() + """,
genre AS (
  SELECT user_id, year, genre FROM (
    SELECT user_id, year, unnest(list_distinct(genre_name)) AS genre FROM snapshot)
  WHERE genre <> '' GROUP BY user_id, year, genre
  QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, genre) = 1),
director AS (
  SELECT user_id, year, director FROM snapshot WHERE director <> 'Unknown' GROUP BY user_id, year, director
  QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, director) = 1),
runs AS (
  SELECT user_id, year, date - CAST(row_number() OVER (PARTITION BY user_id, year ORDER BY date) AS INT) AS run
  FROM (SELECT DISTINCT user_id, year, date FROM snapshot)),
streak AS (
  SELECT user_id, year, max(n) AS n FROM (SELECT user_id, year, run, count(*) AS n FROM runs GROUP BY ALL) GROUP BY ALL)
SELECT s.user_id, s.year, CAST(sum(s.runtime) AS BIGINT) AS minutes, any_value(g.genre) AS top_genre,
  any_value(d.director) AS top_director, CAST(any_value(k.n) AS INT) AS longest_streak
FROM snapshot s LEFT JOIN genre g USING (user_id, year) LEFT JOIN director d USING (user_id, year)
JOIN streak k USING (user_id, year) GROUP BY s.user_id, s.year"""

FILM_CATALOGUE_DOCUMENTS = _with(GENRE_ARRAY_CTE, """cast_and_crew AS (
  SELECT c.film_id, list({'role': c.role, 'person_id': c.person_id, 'person_name': p.name,
    'character_name': c.character_name} ORDER BY c.role, c.person_id) AS credits
  FROM credits c LEFT JOIN people p ON p.person_id = c.person_id GROUP BY c.film_id)""", """liked AS (
  SELECT d.film_id, r.* FROM (SELECT DISTINCT film_id, review_id FROM diary_entries) d
  JOIN reviews r ON r.review_id = d.review_id WHERE r.review IS NOT NULL AND r.spoiler = false
  QUALIFY row_number() OVER (PARTITION BY d.film_id ORDER BY coalesce(r.like_count, 0) DESC, r.review_id) <= 3)""", """best AS (
  SELECT film_id, list({'review_id': review_id, 'review': review, 'like_count': like_count}
    ORDER BY coalesce(like_count, 0) DESC, review_id) AS top_reviews FROM liked GROUP BY film_id)""") + """SELECT
  f.film_id, f.name, f.release_date, f.runtime, s.name AS studio_name, coalesce(g.genre_name, []) AS genres,
  coalesce(c.credits, []) AS credits, coalesce(b.top_reviews, []) AS top_reviews
FROM films f LEFT JOIN studios s ON s.studio_id = f.studio_id LEFT JOIN genre_array g ON g.film_id = f.film_id
LEFT JOIN cast_and_crew c ON c.film_id = f.film_id LEFT JOIN best b ON b.film_id = f.film_id"""
