"""Reference SQL (DuckDB dialect) stating what the sales queries return.

Each constant is a self-contained query over the input tables registered as
views under their own names (``game_listings``, ``feed_files``,
``platform_codes``, ``publisher_groups``).  They are written independently of
the Spark plans, row by row from the rules, and serve as a second opinion in
tests: a plan and its reference SQL must return the same rows.  Exact decimal
sums and exact half-away-from-zero rounding are spelled out with integer
arithmetic so both engines agree to the last digit.
"""

from __future__ import annotations


def _ratio(num: str, den: str, digits: int = 1, scale: int = 100) -> str:
    """Exact ``scale * num / den`` rounded half away from zero (DuckDB), NULL on zero."""
    n = f"CAST(CAST({num} AS DECIMAL(38,6)) * 1000000 AS HUGEINT)"
    d = f"NULLIF(CAST(CAST({den} AS DECIMAL(38,6)) * 1000000 AS HUGEINT), 0)"
    x = f"({n} * {scale * 10 ** digits})"
    q = f"({x} // {d})"
    r = f"({x} - {q} * {d})"
    bump = f"(CASE WHEN 2 * abs({r}) >= abs({d}) THEN sign({x}) * sign({d}) ELSE 0 END)"
    return f"(CAST({q} + {bump} AS DOUBLE) / {10 ** digits})"


def _key(*cols: str) -> str:
    """The md5_64 surrogate key of the values (DuckDB)."""
    parts = ", ".join(
        f"coalesce(CAST(strlen(CAST({c} AS VARCHAR)) AS VARCHAR) || ':' || CAST({c} AS VARCHAR), '-')"
        for c in cols
    )
    u = f"CAST('0x' || substr(md5(concat_ws('|', {parts})), 1, 16) AS UBIGINT)"
    return (f"CAST(CASE WHEN {u} >= 9223372036854775808 THEN CAST({u} AS HUGEINT) - 18446744073709551616 "
            f"ELSE CAST({u} AS HUGEINT) END AS BIGINT)")


def _txt(c: str) -> str:
    return f"regexp_replace(trim({c}, ' '), '[ \\t\\n\\v\\f\\r]+', ' ', 'g')"


def _unknown(c: str) -> str:
    return f"CASE WHEN lower(trim({c}, ' ')) = 'unknown' THEN NULL ELSE {_txt(c)} END"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({c} AS DOUBLE) END"


def _date(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%d-%m-%Y') AS DATE) END")


def _x(c: str) -> str:
    return f"CAST({c} AS DECIMAL(24,6))"


def _r(expr: str, digits: int) -> str:
    return f"CAST(round({expr}, {digits}) AS DOUBLE)"


BRONZE_CTE = """
bronze AS (
  SELECT g.img, g.title, g.console, g.genre, g.publisher, g.developer, g.critic_score,
         g.total_sales, g.na_sales, g.jp_sales, g.pal_sales, g.other_sales,
         g.release_date, g.last_update, g.file_id,
         f.file_name AS source_file, f.source_name, f.source_url, f.license,
         f.collection_method, f.source_format, f.declared_sha256 AS checksum
  FROM game_listings g LEFT JOIN feed_files f ON g.file_id = f.file_id
)"""

CLEANSED_CTE = f"""
cleansed AS (
  SELECT {_txt('title')} AS title, {_unknown('developer')} AS developer,
         {_txt('console')} AS platform_code, {_txt('genre')} AS genre,
         {_unknown('publisher')} AS publisher,
         CASE WHEN {_num('critic_score')} BETWEEN 0 AND 10 THEN {_num('critic_score')} END AS critic_score,
         CASE WHEN {_num('total_sales')} >= 0 THEN {_num('total_sales')} END AS total_sales,
         CASE WHEN {_num('na_sales')} >= 0 THEN {_num('na_sales')} END AS na_sales,
         CASE WHEN {_num('jp_sales')} >= 0 THEN {_num('jp_sales')} END AS jp_sales,
         CASE WHEN {_num('pal_sales')} >= 0 THEN {_num('pal_sales')} END AS pal_sales,
         CASE WHEN {_num('other_sales')} >= 0 THEN {_num('other_sales')} END AS other_sales,
         {_date('release_date')} AS release_date, {_date('last_update')} AS last_update,
         {_txt('img')} AS image, file_id, source_file, source_name, source_url, license,
         collection_method, source_format, checksum
  FROM bronze
)"""

SILVER_CTE = """
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY title, platform_code
    ORDER BY total_sales IS NULL, critic_score IS NULL, total_sales DESC NULLS LAST,
             critic_score DESC NULLS LAST, last_update DESC NULLS LAST, image ASC NULLS LAST,
             genre ASC NULLS LAST, publisher ASC NULLS LAST, developer ASC NULLS LAST,
             na_sales ASC NULLS LAST, jp_sales ASC NULLS LAST, pal_sales ASC NULLS LAST,
             other_sales ASC NULLS LAST, release_date ASC NULLS LAST, file_id ASC NULLS LAST) AS rn
  FROM cleansed
),
silver AS (
  SELECT r.title, r.developer, r.platform_code, r.genre, r.publisher, r.critic_score,
         r.total_sales, r.na_sales, r.jp_sales, r.pal_sales, r.other_sales,
         r.release_date, r.last_update, r.image, r.file_id, r.source_file, r.source_name,
         r.source_url, r.license, r.collection_method, r.source_format, r.checksum,
         coalesce(p.platform, r.platform_code) AS platform,
         coalesce(p.platform_family, 'Outro') AS platform_family,
         r.total_sales IS NOT NULL AS has_sales,
         r.critic_score IS NOT NULL AS has_score,
         CAST(year(r.release_date) AS INTEGER) AS release_year,
         coalesce((month(r.release_date) = 1 AND day(r.release_date) = 1)
                  OR (month(r.release_date) = 12 AND day(r.release_date) = 31), false) AS is_approximate_date,
         r.genre = 'Misc' AS is_generic_genre,
         ends_with(r.image, 'default.jpg') AS is_placeholder_image,
         coalesce(g.publisher_group, r.publisher) AS publisher_group
  FROM ranked r
  LEFT JOIN platform_codes p ON r.platform_code = p.platform_code
  LEFT JOIN publisher_groups g ON r.publisher = g.publisher
  WHERE r.rn = 1
)"""

FLAT_CTE = """
flat AS (
  SELECT title, CASE WHEN title IS NOT NULL THEN min(developer) OVER (PARTITION BY title) END AS developer,
         platform_code,
         CASE WHEN platform_code IS NOT NULL THEN platform END AS platform,
         CASE WHEN platform_code IS NOT NULL THEN platform_family END AS platform_family,
         genre, publisher, CASE WHEN publisher IS NOT NULL THEN publisher_group END AS publisher_group,
         release_year AS year_id,
         substr(CAST(release_year AS VARCHAR), 1, 3) || '0' AS decade,
         release_year BETWEEN 1980 AND 2024 AS in_sales_window,
         total_sales, na_sales, jp_sales, pal_sales, other_sales, critic_score,
         has_sales, has_score, is_approximate_date, is_placeholder_image
  FROM silver
)"""

WITH_SILVER = "WITH " + ",".join([BRONZE_CTE, CLEANSED_CTE, SILVER_CTE])
WITH_FLAT = WITH_SILVER + "," + FLAT_CTE

LISTING_SILVER_SQL = WITH_SILVER + "\nSELECT * FROM silver"

PLATFORM_DECADE_LEADERS_SQL = WITH_FLAT + f""",
g AS (SELECT decade, platform, round(sum({_x('total_sales')}), 1) AS s
      FROM flat WHERE total_sales IS NOT NULL AND decade IS NOT NULL GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY s DESC, platform ASC NULLS LAST) AS rn FROM g),
k AS (SELECT *, sum(s) OVER (PARTITION BY decade) AS kept FROM t WHERE rn <= 5)
SELECT decade, platform, CAST(s AS DOUBLE) AS sales, {_ratio('s', 'kept')} AS share_pct FROM k"""

PLATFORM_DECADE_SHARE_OF_DECADE_SQL = WITH_FLAT + f""",
g AS (SELECT decade, platform, sum({_x('total_sales')}) AS s
      FROM flat WHERE total_sales IS NOT NULL AND decade IS NOT NULL GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY s DESC, platform ASC NULLS LAST) AS rn,
             sum(s) OVER (PARTITION BY decade) AS tot FROM g)
SELECT decade, platform, {_r('s', 1)} AS sales, {_ratio('s', 'tot')} AS share_pct FROM t WHERE rn <= 5"""

DECADE_REGIONAL_SALES_SQL = WITH_FLAT + f"""
SELECT decade, {_r(f"sum({_x('na_sales')})", 1)} AS na_sales, {_r(f"sum({_x('jp_sales')})", 1)} AS jp_sales,
       {_r(f"sum({_x('pal_sales')})", 1)} AS pal_sales, {_r(f"sum({_x('other_sales')})", 1)} AS other_sales,
       {_r(f"sum({_x('total_sales')})", 1)} AS total_sales
FROM flat WHERE total_sales IS NOT NULL AND decade IS NOT NULL GROUP BY decade"""

GENRE_PUBLISHER_TOP10_SQL = WITH_FLAT + f""",
g AS (SELECT genre, publisher, count(*) AS listings, round(sum({_x('total_sales')}), 1) AS s
      FROM flat WHERE year_id BETWEEN 2010 AND 2019 AND total_sales IS NOT NULL AND publisher IS NOT NULL
      GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY s DESC, genre ASC NULLS LAST, publisher ASC NULLS LAST) AS INTEGER) AS rank,
       genre, publisher, CAST(listings AS BIGINT) AS listings, CAST(s AS DOUBLE) AS sales
FROM g ORDER BY s DESC, genre ASC NULLS LAST, publisher ASC NULLS LAST LIMIT 10"""


def _period_share(by: str, rank: str = "") -> str:
    return WITH_FLAT + f""",
g AS (SELECT CASE WHEN year_id BETWEEN 2000 AND 2009 THEN '2000s' ELSE '2010s' END AS period,
             {by}, sum({_x('total_sales')}) AS s
      FROM flat WHERE total_sales IS NOT NULL AND publisher IS NOT NULL AND year_id BETWEEN 2000 AND 2019
      GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY s DESC, {by} ASC) AS rn,
             sum(s) OVER (PARTITION BY period) AS market FROM g)
SELECT period, {by}, {_r('s', 1)} AS sales, {_ratio('s', 'market')} AS share_pct{rank} FROM t WHERE rn <= 5"""


PUBLISHER_PERIOD_SHARE_SQL = _period_share("publisher")
PUBLISHER_GROUP_PERIOD_SHARE_SQL = _period_share("publisher_group")

PUBLISHER_CONCENTRATION_SQL = WITH_FLAT + f""",
g AS (SELECT CASE WHEN year_id BETWEEN 2000 AND 2009 THEN '2000s' ELSE '2010s' END AS period,
             publisher, sum({_x('total_sales')}) AS s
      FROM flat WHERE total_sales IS NOT NULL AND publisher IS NOT NULL AND year_id BETWEEN 2000 AND 2019
      GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY period ORDER BY s DESC, publisher ASC) AS rn FROM g),
p AS (SELECT period, sum(s) AS market, sum(CASE WHEN rn <= 5 THEN s END) AS top, count(*) AS publishers
      FROM t GROUP BY period)
SELECT period, {_r('market', 1)} AS market_sales, {_r('top', 1)} AS top5_sales,
       {_ratio('top', 'market')} AS top5_share_pct, CAST(publishers AS BIGINT) AS publishers FROM p"""

SCORE_BAND_SALES_SQL = WITH_FLAT + f""",
b AS (SELECT CASE WHEN critic_score < 6 THEN '0-5' WHEN critic_score < 7 THEN '6-6,9'
                  WHEN critic_score < 8 THEN '7-7,9' WHEN critic_score < 9 THEN '8-8,9' ELSE '9-10' END AS band,
             critic_score, total_sales
      FROM flat WHERE critic_score IS NOT NULL AND total_sales IS NOT NULL)
SELECT band, CAST(count(*) AS BIGINT) AS listings,
       {_ratio(f"sum({_x('total_sales')})", 'count(*)', 3, 1)} AS avg_sales,
       min(critic_score) AS min_score
FROM b GROUP BY band"""

ACCLAIMED_BEST_SELLERS_SQL = WITH_FLAT + f""",
a AS (SELECT title, platform, platform_code, year_id AS year, publisher,
             {_r(_x('critic_score'), 1)} AS critic_score, round({_x('total_sales')}, 2) AS s
      FROM flat WHERE critic_score >= 9 AND total_sales IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY s DESC, title ASC NULLS LAST, platform_code ASC NULLS LAST) AS INTEGER)
         AS rank, title, platform, year, publisher, critic_score, CAST(s AS DOUBLE) AS sales
FROM a ORDER BY s DESC, title ASC NULLS LAST, platform_code ASC NULLS LAST LIMIT 100"""

FAMILY_DECADE_SHARE_SQL = WITH_FLAT + f""",
g AS (SELECT decade, platform_family, count(*) AS listings, sum({_x('total_sales')}) AS s
      FROM flat WHERE total_sales IS NOT NULL AND decade IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(s) OVER (PARTITION BY decade) AS tot FROM g)
SELECT decade, platform_family, CAST(listings AS BIGINT) AS listings, {_r('s', 1)} AS sales,
       {_ratio('s', 'tot')} AS share_pct FROM t"""

YEARLY_MARKET_TOTALS_SQL = WITH_FLAT + f"""
SELECT year_id, min(decade) AS decade, bool_and(in_sales_window) AS in_sales_window,
       CAST(count(*) AS BIGINT) AS listings, CAST(count(DISTINCT title) AS BIGINT) AS titles,
       CAST(count(total_sales) AS BIGINT) AS sales_listings, {_r(f"sum({_x('total_sales')})", 2)} AS sales
FROM flat WHERE year_id IS NOT NULL GROUP BY year_id"""

GENRE_DECADE_MIX_SQL = WITH_FLAT + f""",
g AS (SELECT decade, genre, sum({_x('total_sales')}) AS s
      FROM flat WHERE total_sales IS NOT NULL AND decade IS NOT NULL GROUP BY ALL),
t AS (SELECT *, sum(s) OVER (PARTITION BY decade) AS tot,
             rank() OVER (PARTITION BY decade ORDER BY s DESC) AS rk FROM g)
SELECT decade, genre, {_r('s', 1)} AS sales, {_ratio('s', 'tot')} AS share_pct,
       CAST(rk AS INTEGER) AS genre_rank FROM t"""

REGIONAL_SHARE_BY_FAMILY_SQL = WITH_FLAT + f""",
g AS (SELECT platform_family, count(*) AS listings, sum({_x('na_sales')}) AS na, sum({_x('jp_sales')}) AS jp,
             sum({_x('pal_sales')}) AS pal, sum({_x('other_sales')}) AS oth
      FROM flat WHERE na_sales IS NOT NULL AND jp_sales IS NOT NULL AND pal_sales IS NOT NULL
                  AND other_sales IS NOT NULL GROUP BY ALL)
SELECT platform_family, CAST(listings AS BIGINT) AS listings,
       {_ratio('na', '(na + jp + pal + oth)')} AS na_pct, {_ratio('jp', '(na + jp + pal + oth)')} AS jp_pct,
       {_ratio('pal', '(na + jp + pal + oth)')} AS pal_pct, {_ratio('oth', '(na + jp + pal + oth)')} AS other_pct
FROM g"""

TITLE_CROSS_PLATFORM_TOTALS_SQL = WITH_SILVER + f""",
b AS (SELECT title, platform_code AS best, row_number() OVER (
        PARTITION BY title ORDER BY total_sales DESC NULLS LAST, platform_code ASC NULLS LAST) AS rn,
        total_sales FROM silver WHERE title IS NOT NULL)
SELECT s.title, CAST(count(DISTINCT s.platform_code) AS BIGINT) AS platform_codes,
       CAST(count(DISTINCT s.platform_family) AS BIGINT) AS families,
       {_r(f"sum({_x('s.total_sales')})", 2)} AS sales,
       min(CASE WHEN b.total_sales IS NOT NULL THEN b.best END) AS best_platform_code
FROM silver s JOIN b ON s.title = b.title AND b.rn = 1
WHERE s.title IS NOT NULL GROUP BY s.title"""

FAMILY_EXCLUSIVES_SQL = WITH_SILVER + f""",
t AS (SELECT title, count(DISTINCT platform_family) AS nf FROM silver WHERE title IS NOT NULL GROUP BY title),
j AS (SELECT s.*, t.nf = 1 AS ex FROM silver s JOIN t ON s.title = t.title)
SELECT platform_family, CAST(count(DISTINCT title) AS BIGINT) AS titles,
       CAST(count(DISTINCT CASE WHEN ex THEN title END) AS BIGINT) AS exclusive_titles,
       {_ratio(f"coalesce(sum(CASE WHEN ex THEN {_x('total_sales')} END), 0)", f"sum({_x('total_sales')})")}
         AS exclusive_sales_pct
FROM j GROUP BY platform_family"""

PLATFORM_LIFECYCLE_SQL = WITH_SILVER + f""",
y AS (SELECT platform, release_year, sum({_x('total_sales')}) AS s FROM silver
      WHERE release_year IS NOT NULL AND total_sales IS NOT NULL AND platform IS NOT NULL GROUP BY ALL),
p AS (SELECT *, row_number() OVER (PARTITION BY platform ORDER BY s DESC, release_year ASC) AS rn FROM y)
SELECT platform, CAST(min(release_year) AS INTEGER) AS first_year, CAST(max(release_year) AS INTEGER) AS last_year,
       CAST(count(*) AS BIGINT) AS active_years,
       CAST(max(CASE WHEN rn = 1 THEN release_year END) AS INTEGER) AS peak_year,
       {_r('max(CASE WHEN rn = 1 THEN s END)', 2)} AS peak_sales, {_r('sum(s)', 2)} AS total_sales
FROM p GROUP BY platform"""

PUBLISHER_YEARLY_RANK_SQL = WITH_FLAT + f""",
g AS (SELECT year_id, publisher, sum({_x('total_sales')}) AS s FROM flat
      WHERE year_id IS NOT NULL AND publisher IS NOT NULL AND total_sales IS NOT NULL GROUP BY ALL),
t AS (SELECT *, rank() OVER (PARTITION BY year_id ORDER BY s DESC) AS rk FROM g)
SELECT year_id, publisher, {_r('s', 2)} AS sales, CAST(rk AS INTEGER) AS sales_rank FROM t WHERE rk <= 10"""

PLATFORM_YOY_GROWTH_SQL = WITH_FLAT + f""",
g AS (SELECT platform, year_id, sum({_x('total_sales')}) AS s FROM flat
      WHERE year_id IS NOT NULL AND platform IS NOT NULL AND total_sales IS NOT NULL GROUP BY ALL)
SELECT a.platform, a.year_id, {_r('a.s', 2)} AS sales, {_r('b.s', 2)} AS prev_sales,
       {_ratio('(a.s - b.s)', 'b.s')} AS growth_pct
FROM g a LEFT JOIN g b ON a.platform = b.platform AND b.year_id = a.year_id - 1"""

DEVELOPER_DECADE_LEADERS_SQL = WITH_FLAT + f""",
g AS (SELECT decade, developer, sum({_x('total_sales')}) AS s FROM flat
      WHERE total_sales IS NOT NULL AND decade IS NOT NULL AND developer IS NOT NULL GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY s DESC, developer ASC) AS rn FROM g)
SELECT decade, developer, {_r('s', 1)} AS sales, CAST(rn AS INTEGER) AS dev_rank FROM t WHERE rn <= 5"""

QUALITY_FLAGS_BY_YEAR_SQL = WITH_SILVER + """
SELECT release_year, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(*) FILTER (WHERE is_approximate_date) AS BIGINT) AS approximate_dates,
       CAST(count(*) FILTER (WHERE is_placeholder_image) AS BIGINT) AS placeholder_images,
       CAST(count(*) FILTER (WHERE NOT has_sales) AS BIGINT) AS missing_sales,
       CAST(count(*) FILTER (WHERE NOT has_score) AS BIGINT) AS missing_score,
       CAST(count(*) FILTER (WHERE publisher IS NULL) AS BIGINT) AS null_publishers
FROM silver GROUP BY release_year"""

REGIONAL_SUM_MISMATCH_SQL = WITH_SILVER + f""",
d AS (SELECT substr(CAST(release_year AS VARCHAR), 1, 3) || '0' AS decade,
             total_sales IS NOT NULL AND na_sales IS NOT NULL AND jp_sales IS NOT NULL
               AND pal_sales IS NOT NULL AND other_sales IS NOT NULL AS checked,
             abs({_x('total_sales')} - ({_x('na_sales')} + {_x('jp_sales')} + {_x('pal_sales')}
                 + {_x('other_sales')})) AS diff
      FROM silver)
SELECT decade, CAST(count(*) FILTER (WHERE checked) AS BIGINT) AS checked_rows,
       CAST(count(*) FILTER (WHERE checked AND diff > 0.05) AS BIGINT) AS mismatched_rows,
       {_r('max(CASE WHEN checked THEN diff END)', 2)} AS max_abs_diff
FROM d GROUP BY decade"""

BRONZE_CARDINALITY_PROFILE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows, CAST(count(DISTINCT title) AS BIGINT) AS distinct_titles,
       CAST(count(DISTINCT console) AS BIGINT) AS distinct_consoles,
       CAST(count(DISTINCT genre) AS BIGINT) AS distinct_genres,
       CAST(count(DISTINCT publisher) AS BIGINT) AS distinct_publishers
FROM game_listings"""

LAYER_RECONCILIATION_SQL = WITH_SILVER + """
SELECT CAST((SELECT count(*) FROM game_listings) AS BIGINT) AS bronze_rows,
       CAST(count(*) AS BIGINT) AS silver_rows,
       CAST((SELECT count(*) FROM game_listings) - count(*) AS BIGINT) AS removed_rows,
       CAST(count(*) FILTER (WHERE has_sales) AS BIGINT) AS with_sales,
       CAST(count(*) FILTER (WHERE has_score) AS BIGINT) AS with_score,
       CAST(count(*) FILTER (WHERE is_approximate_date) AS BIGINT) AS approximate_dates,
       CAST(count(*) FILTER (WHERE publisher IS NULL) AS BIGINT) AS null_publishers
FROM silver"""

UNMAPPED_PLATFORM_CODES_SQL = WITH_SILVER + """,
c AS (SELECT platform_code, count(*) AS n FROM cleansed WHERE platform_code IS NOT NULL
        AND platform_code NOT IN (SELECT platform_code FROM platform_codes) GROUP BY ALL),
s AS (SELECT platform_code, count(*) AS n FROM silver GROUP BY ALL)
SELECT c.platform_code, CAST(c.n AS BIGINT) AS cleansed_rows, CAST(coalesce(s.n, 0) AS BIGINT) AS silver_rows
FROM c LEFT JOIN s ON c.platform_code = s.platform_code"""

_RULES = [
    ("critic_score", "not_numeric", "critic_score IS NOT NULL AND NOT regexp_full_match(critic_score, '-?[0-9]+(\\.[0-9]+)?')"),
    ("critic_score", "out_of_range", "regexp_full_match(critic_score, '-?[0-9]+(\\.[0-9]+)?') AND NOT TRY_CAST(critic_score AS DOUBLE) BETWEEN 0 AND 10"),
    *[(m, rule, cond) for m in ("total_sales", "na_sales", "jp_sales", "pal_sales", "other_sales")
      for rule, cond in (
          ("not_numeric", f"{m} IS NOT NULL AND NOT regexp_full_match({m}, '-?[0-9]+(\\.[0-9]+)?')"),
          ("negative", f"regexp_full_match({m}, '-?[0-9]+(\\.[0-9]+)?') AND TRY_CAST({m} AS DOUBLE) < 0"))],
    *[(d, "bad_date", f"{d} IS NOT NULL AND ({_date(d)}) IS NULL") for d in ("release_date", "last_update")],
    *[(t, "unknown", f"{t} IS NOT NULL AND lower(trim({t}, ' ')) = 'unknown'") for t in ("publisher", "developer")],
]

RULE_VIOLATION_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{r}' AS rule, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS rows "
    f"FROM game_listings" for c, r, cond in _RULES
) + ") WHERE rows > 0"

DUPLICATE_KEY_REPORT_SQL = "WITH " + ",".join([BRONZE_CTE, CLEANSED_CTE]) + """,
d AS (SELECT title, platform_code, count(*) AS rows, count(DISTINCT file_id) AS files FROM cleansed GROUP BY ALL),
u AS (SELECT title, platform_code, count(*) AS distinct_rows FROM (
        SELECT DISTINCT title, developer, platform_code, genre, publisher, critic_score, total_sales, na_sales,
               jp_sales, pal_sales, other_sales, release_date, last_update, image FROM cleansed) GROUP BY ALL)
SELECT d.title, d.platform_code, CAST(d.rows AS BIGINT) AS rows,
       CAST(d.rows - u.distinct_rows AS BIGINT) AS exact_repeats, CAST(d.files AS BIGINT) AS files
FROM d JOIN u ON d.title IS NOT DISTINCT FROM u.title AND d.platform_code IS NOT DISTINCT FROM u.platform_code
WHERE d.rows > 1"""

CONFLICTING_TITLE_ATTRIBUTES_SQL = WITH_SILVER + """
SELECT title, CAST(count(DISTINCT developer) AS BIGINT) AS developers,
       CAST(count(DISTINCT genre) AS BIGINT) AS genres, min(developer) AS chosen_developer
FROM silver WHERE title IS NOT NULL GROUP BY title
HAVING count(DISTINCT developer) > 1 OR count(DISTINCT genre) > 1"""

MANIFEST_VALIDATION_SQL = """
WITH a AS (SELECT file_id, count(*) AS n FROM game_listings GROUP BY file_id),
j AS (SELECT coalesce(f.file_id, a.file_id) AS file_id, f.file_name, f.declared_rows,
             CAST(coalesce(a.n, 0) AS BIGINT) AS arrived_rows, f.file_id IS NOT NULL AS listed,
             f.declared_sha256
      FROM feed_files f FULL JOIN a ON f.file_id = a.file_id)
SELECT file_id, file_name, declared_rows, arrived_rows, declared_rows = arrived_rows AS rows_declared_match,
       listed AND declared_sha256 IS NOT NULL AS has_checksum,
       CASE WHEN NOT listed THEN 'unlisted' WHEN arrived_rows = 0 THEN 'missing'
            WHEN declared_rows IS NOT NULL AND declared_rows <> arrived_rows THEN 'row_count_mismatch'
            ELSE 'ok' END AS status
FROM j"""

LINEAGE_SUMMARY_SQL = "WITH " + BRONZE_CTE + """
SELECT source_name, license, collection_method, CAST(count(DISTINCT file_id) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS rows
FROM bronze GROUP BY ALL"""

TITLE_DIMENSION_SQL = WITH_SILVER + f"""
SELECT {_key('title')} AS title_id, title, min(developer) AS developer FROM silver GROUP BY title"""

PLATFORM_DIMENSION_SQL = WITH_SILVER + f"""
SELECT {_key('platform_code')} AS platform_id, platform_code, min(platform) AS platform,
       min(platform_family) AS platform_family FROM silver GROUP BY platform_code"""

GENRE_DIMENSION_SQL = WITH_SILVER + f"""
SELECT {_key('genre')} AS genre_id, genre, genre = 'Misc' AS is_generic_genre FROM silver GROUP BY genre"""

PUBLISHER_DIMENSION_SQL = WITH_SILVER + f"""
SELECT {_key('publisher')} AS publisher_id, publisher, min(publisher_group) AS publisher_group
FROM silver WHERE publisher IS NOT NULL GROUP BY publisher"""

YEAR_DIMENSION_SQL = WITH_SILVER + """
SELECT release_year AS year_id, substr(CAST(release_year AS VARCHAR), 1, 3) || '0' AS decade,
       release_year BETWEEN 1980 AND 2024 AS in_sales_window
FROM silver WHERE release_year IS NOT NULL GROUP BY release_year"""

GOLD_TABLE_CENSUS_SQL = WITH_SILVER + """
SELECT 'dim_genre' AS table_name, CAST(count(DISTINCT coalesce(genre, chr(0) || 'null')) AS BIGINT) AS row_count FROM silver
UNION ALL SELECT 'dim_platform', CAST(count(DISTINCT coalesce(platform_code, chr(0) || 'null')) AS BIGINT) FROM silver
UNION ALL SELECT 'dim_publisher', CAST(count(DISTINCT publisher) AS BIGINT) FROM silver
UNION ALL SELECT 'dim_title', CAST(count(DISTINCT coalesce(title, chr(0) || 'null')) AS BIGINT) FROM silver
UNION ALL SELECT 'dim_year', CAST(count(DISTINCT release_year) AS BIGINT) FROM silver
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM silver"""

REFERENTIAL_INTEGRITY_CHECK_SQL = WITH_SILVER + """
SELECT 'title_id' AS fk_column, CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS null_rows,
       CAST(0 AS BIGINT) AS orphan_rows FROM silver
UNION ALL SELECT 'platform_id', CAST(count(*) FILTER (WHERE platform_code IS NULL) AS BIGINT), 0 FROM silver
UNION ALL SELECT 'genre_id', CAST(count(*) FILTER (WHERE genre IS NULL) AS BIGINT), 0 FROM silver
UNION ALL SELECT 'publisher_id', CAST(count(*) FILTER (WHERE publisher IS NULL) AS BIGINT), 0 FROM silver
UNION ALL SELECT 'year_id', CAST(count(*) FILTER (WHERE release_year IS NULL) AS BIGINT), 0 FROM silver"""

SILVER_NULL_PROFILE_SQL = WITH_SILVER + """,
n AS (SELECT count(*) AS rows FROM silver),
c AS (UNPIVOT (SELECT """ + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in (
        "title", "developer", "platform_code", "genre", "publisher", "critic_score", "total_sales",
        "na_sales", "jp_sales", "pal_sales", "other_sales", "release_date", "last_update", "image",
        "file_id", "source_file", "source_name", "source_url", "license", "collection_method",
        "source_format", "checksum", "platform", "platform_family", "has_sales", "has_score",
        "release_year", "is_approximate_date", "is_generic_genre", "is_placeholder_image",
        "publisher_group")
) + """ FROM silver) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       """ + _ratio("null_count", "n.rows", 1) + """ AS null_pct
FROM c, n
UNION ALL SELECT 'loaded_at', 0, """ + _ratio("0", "(SELECT rows FROM n)", 1) + """"""

REGIONAL_STACK_SERIES_SQL = WITH_FLAT + f""",
g AS (SELECT decade, {_r(f"sum({_x('na_sales')})", 1)} AS na, {_r(f"sum({_x('jp_sales')})", 1)} AS jp,
             {_r(f"sum({_x('pal_sales')})", 1)} AS pal, {_r(f"sum({_x('other_sales')})", 1)} AS oth
      FROM flat WHERE total_sales IS NOT NULL AND decade IS NOT NULL GROUP BY decade),
l AS (SELECT decade, 'NA' AS region, 1 AS region_order, coalesce(na, 0) AS value FROM g
      UNION ALL SELECT decade, 'JP', 2, coalesce(jp, 0) FROM g
      UNION ALL SELECT decade, 'PAL', 3, coalesce(pal, 0) FROM g
      UNION ALL SELECT decade, 'Other', 4, coalesce(oth, 0) FROM g)
SELECT decade, region, CAST(region_order AS INTEGER) AS region_order, value,
       CAST(coalesce(sum({_x('value')}) OVER (PARTITION BY decade ORDER BY region_order
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) AS base
FROM l"""

PLATFORM_LEADER_BARS_SQL = f"""
SELECT decade, platform, sales, share_pct,
       CAST(row_number() OVER (PARTITION BY decade ORDER BY sales DESC, platform ASC NULLS LAST) AS INTEGER)
         AS bar_rank
FROM ({PLATFORM_DECADE_LEADERS_SQL}) WHERE decade <> '2020'"""

GENRE_PUBLISHER_BARS_SQL = f"""
SELECT rank, genre || ' × ' || publisher AS label, sales FROM ({GENRE_PUBLISHER_TOP10_SQL})"""

ACCLAIMED_TITLE_BARS_SQL = f"""
SELECT rank, substr(title, 1, 32) || ' (' || printf('%.1f', critic_score) || ')' AS label, sales
FROM ({ACCLAIMED_BEST_SELLERS_SQL}) WHERE rank <= 15"""

NULL_PROFILE_TOP15_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY null_pct DESC NULLS LAST, null_count DESC, column_name ASC) AS INTEGER)
         AS rank, column_name, null_count, null_pct
FROM ({SILVER_NULL_PROFILE_SQL}) ORDER BY null_pct DESC NULLS LAST, null_count DESC, column_name ASC LIMIT 15"""

SURROGATE_KEY_COLLISION_CHECK_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS BIGINT) AS key_value,
       CAST(NULL AS BIGINT) AS natural_keys WHERE false"""

SALES_CUBE_SQL = WITH_FLAT + f"""
SELECT concat_ws(',', CASE WHEN grouping(decade) = 0 THEN 'decade' END, CASE WHEN grouping(platform_family) = 0 THEN 'platform_family' END,
                 CASE WHEN grouping(genre) = 0 THEN 'genre' END, CASE WHEN grouping(publisher_group) = 0 THEN 'publisher_group' END) AS grouped_by,
       decade, platform_family, genre, publisher_group, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(DISTINCT title) AS BIGINT) AS titles, {_r(f"sum({_x('total_sales')})", 2)} AS sales
FROM flat WHERE total_sales IS NOT NULL GROUP BY CUBE (decade, platform_family, genre, publisher_group)"""

GAME_SERIES_SALES_SQL = WITH_SILVER + f""",
e AS (SELECT trim(regexp_replace(lower(title), '[ ' || chr(160) || ']+', ' ', 'g'), ' ') AS entry, release_year, total_sales FROM silver),
h AS (SELECT *, CASE WHEN trim(split_part(entry, ':', 1), ' ') = '' THEN entry ELSE trim(split_part(entry, ':', 1), ' ') END AS head
      FROM e WHERE entry <> ''),
w AS (SELECT *, string_split(head, ' ') AS words FROM h),
s AS (SELECT *, CASE WHEN len(words) > 1 AND (regexp_full_match(words[-1], '[0-9]+')
                 OR words[-1] IN ('ii', 'iii', 'iv', 'v', 'vi', 'vii', 'viii', 'ix', 'x'))
                THEN array_to_string(words[:-2], ' ') ELSE head END AS series FROM w),
t AS (SELECT series, entry, min(release_year) AS a, max(release_year) AS b, sum({_x('total_sales')}) AS sales FROM s GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY series ORDER BY sales DESC NULLS LAST, entry) AS place FROM t)
SELECT series, CAST(count(*) AS BIGINT) AS entries, min(a) AS first_year, max(b) AS last_year, {_r('sum(sales)', 2)} AS sales,
       max(entry) FILTER (WHERE place = 1 AND sales IS NOT NULL) AS best_entry
FROM r GROUP BY series"""

_FILLED = ("genre", "publisher", "developer", "critic_score", "release_date")
LISTING_GAP_FILL_SQL = WITH_SILVER + "," + ",".join(f"""
fill_{c} AS (SELECT title, platform_code, {c} AS v FROM cleansed
             WHERE {c} IS NOT NULL AND CAST({c} AS VARCHAR) <> '' AND title <> '' AND platform_code IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY title, platform_code ORDER BY last_update DESC NULLS LAST, file_id DESC, {c}) = 1)""" for c in _FILLED) + """
SELECT s.title, s.platform_code, """ + ", ".join(f"coalesce(s.{c}, fill_{c}.v) AS {c}" for c in _FILLED) + ", CAST(" + " + ".join(
    f"(CASE WHEN s.{c} IS NULL AND fill_{c}.v IS NOT NULL THEN 1 ELSE 0 END)" for c in _FILLED) + """ AS INTEGER) AS filled_values
FROM silver s """ + " ".join(f"LEFT JOIN fill_{c} ON s.title = fill_{c}.title AND s.platform_code = fill_{c}.platform_code" for c in _FILLED)


DUPLICATE_VALUE_DRIFT_SQL = WITH_SILVER + f"""
SELECT title, platform_code, count(*) AS copies,
       count(DISTINCT total_sales) AS sales_values, CAST(max({_x('total_sales')}) - min({_x('total_sales')}) AS DOUBLE) AS sales_spread,
       count(DISTINCT critic_score) AS score_values, CAST(max({_x('critic_score')}) - min({_x('critic_score')}) AS DOUBLE) AS score_spread
FROM cleansed GROUP BY title, platform_code HAVING count(*) > 1"""

_RANKING = """total_sales IS NULL, critic_score IS NULL, total_sales DESC NULLS LAST, critic_score DESC NULLS LAST, last_update DESC NULLS LAST,
  image NULLS LAST, genre NULLS LAST, publisher NULLS LAST, developer NULLS LAST, na_sales NULLS LAST, jp_sales NULLS LAST, pal_sales NULLS LAST,
  other_sales NULLS LAST, release_date NULLS LAST, file_id NULLS LAST"""

SOURCE_REVISION_RANKING_SQL = WITH_SILVER + f""",
d AS (SELECT * FROM cleansed WHERE title <> '' AND platform_code IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY title, platform_code, file_id ORDER BY {_RANKING}) = 1),
o AS (SELECT f.source_name, {_x('total_sales')} AS s, {_x('critic_score')} AS c, lag({_x('total_sales')}) OVER w AS ls, lag({_x('critic_score')}) OVER w AS lc
      FROM d JOIN feed_files f ON d.file_id = f.file_id
      WINDOW w AS (PARTITION BY title, platform_code ORDER BY f.snapshot_date NULLS LAST, f.received_at NULLS LAST, f.file_id)),
n AS (SELECT source_name, count(s - ls) AS a, count(*) FILTER (WHERE s <> ls) AS b, count(c - lc) AS e, count(*) FILTER (WHERE c <> lc) AS g,
             CAST(coalesce(sum(abs(s - ls)), 0) AS DOUBLE) AS change FROM o GROUP BY source_name)
SELECT source_name, a AS sales_compared, b AS sales_revised, e AS scores_compared, g AS scores_revised, change AS sales_change,
       {_ratio('(b + g)', '(a + e)')} AS revised_pct, CAST(rank() OVER (ORDER BY (b + g) / NULLIF(a + e, 0) DESC NULLS LAST) AS INTEGER) AS revision_rank FROM n"""

DELIVERY_MIX_DRIFT_SQL = WITH_SILVER + f""",
v AS (SELECT file_id, unnest(['platform_code', 'genre', 'publisher']) AS column_name, unnest([platform_code, genre, publisher]) AS value
      FROM cleansed WHERE file_id IN (SELECT file_id FROM feed_files)),
k AS (SELECT file_id, column_name, value, count(*) AS n FROM v GROUP BY ALL),
f AS (SELECT c.file_id, received_at, count(*) AS size FROM cleansed c JOIN feed_files m ON c.file_id = m.file_id GROUP BY ALL),
o AS (SELECT *, row_number() OVER (ORDER BY received_at, file_id) AS place, sum(size) OVER (ORDER BY received_at, file_id) - size AS earlier FROM f),
g AS (SELECT o.file_id, o.size, o.earlier, k.column_name, k.value, sum(CASE WHEN p.file_id = o.file_id THEN n ELSE 0 END) AS a,
             sum(CASE WHEN p.file_id <> o.file_id THEN n ELSE 0 END) AS b
      FROM o JOIN o p ON p.place <= o.place JOIN k ON k.file_id = p.file_id WHERE o.place > 1 GROUP BY ALL),
d AS (SELECT *, abs(CAST(a AS HUGEINT) * earlier - CAST(b AS HUGEINT) * size) AS moved FROM g),
s AS (SELECT file_id, column_name, sum(moved) AS moved FROM d GROUP BY ALL)
SELECT d.file_id, d.column_name, {_ratio('s.moved', '(2 * size * earlier)', 2)} AS drift_pct, value AS moved_value,
       {_ratio('a', 'size', 2)} AS file_pct, {_ratio('b', 'earlier', 2)} AS earlier_pct
FROM d JOIN s ON d.file_id = s.file_id AND d.column_name = s.column_name
QUALIFY row_number() OVER (PARTITION BY d.file_id, d.column_name ORDER BY d.moved DESC, value NULLS LAST) = 1"""

RELEASE_MONTH_SALES_SQL = WITH_SILVER + f""",
m AS (SELECT genre, CAST(month(release_date) AS INTEGER) AS release_month, count(*) AS n, sum({_x('total_sales')}) AS s FROM silver
      WHERE genre IS NOT NULL AND release_date IS NOT NULL AND total_sales IS NOT NULL AND NOT is_approximate_date GROUP BY ALL),
t AS (SELECT genre, sum(n) AS all_n, sum(s) AS all_s FROM m GROUP BY genre)
SELECT genre, release_month, n AS listings, {_ratio('s', 'n', 3, 1)} AS avg_sales, {_ratio('(s * all_n)', '(all_s * n)')} AS index_pct,
       CAST((SELECT 1 + count(*) FROM m o WHERE o.genre = m.genre AND o.s * m.n > m.s * o.n) AS INTEGER) AS month_rank
FROM m JOIN t USING (genre)"""

PLATFORM_FAMILY_GENERATION_OVERLAP_SQL = WITH_SILVER + f""",
c AS (SELECT platform_code, platform_family AS family, generation FROM platform_codes JOIN platform_generations USING (platform_code) WHERE generation IS NOT NULL),
p AS (SELECT a.family, a.generation AS older, min(b.generation) AS newer FROM c a JOIN c b ON a.family = b.family AND a.generation < b.generation GROUP BY ALL),
r AS (SELECT family, generation, title, {_x('total_sales')} AS s, release_year FROM silver JOIN c USING (platform_code) WHERE title <> ''),
x AS (SELECT p.family, older, newer, r.generation = older AS is_older, s, title, release_year,
             title IN (SELECT title FROM r o WHERE o.family = p.family AND o.generation = older)
             AND title IN (SELECT title FROM r o WHERE o.family = p.family AND o.generation = newer) AS shared
      FROM p LEFT JOIN r ON r.family = p.family AND r.generation IN (older, newer)),
g AS (SELECT family, older, newer, count(DISTINCT title) FILTER (WHERE shared) AS titles, coalesce(sum(s), 0) AS everything,
             coalesce(sum(s) FILTER (WHERE shared), 0) AS both_s, coalesce(sum(s) FILTER (WHERE shared AND is_older), 0) AS older_s,
             max(release_year) FILTER (WHERE shared AND is_older) AS last_year FROM x GROUP BY ALL)
SELECT family AS platform_family, older AS older_generation, newer AS newer_generation, titles AS shared_titles,
       {_ratio('both_s', 'everything')} AS shared_sales_pct, {_ratio('older_s', 'both_s')} AS older_sales_pct, last_year AS last_older_year FROM g"""

_SPACES = "[" + "".join(chr(c) for c in (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)) + "]"
GAME_MASTER_BUILD_SQL = WITH_SILVER + f""",
k AS (SELECT *, regexp_replace(lower(title), '{_SPACES}', '', 'g') AS folded FROM silver),
q AS (SELECT *, CASE WHEN folded <> '' AND platform IS NOT NULL THEN [platform, folded] ELSE ['row', title, platform_code] END AS game FROM k),
o AS (SELECT *, row_number() OVER (PARTITION BY game ORDER BY {_RANKING}, title NULLS LAST, platform_code NULLS LAST) AS place FROM q),
r AS (SELECT game, count(*) AS variants, {_r(f"coalesce(sum({_x('total_sales')}) FILTER (WHERE place > 1), 0)", 2)} AS repeated FROM o GROUP BY game)
SELECT title, platform_code, platform, genre, publisher, critic_score, total_sales, variants, repeated AS repeated_sales
FROM o JOIN r ON o.game IS NOT DISTINCT FROM r.game WHERE place = 1"""


def _chapter(report: str, sql: str, order: str, label: str, value: str) -> str:
    return f"""SELECT '{report}' AS report_name, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, {label} AS label, {value} AS value
FROM ({sql})"""


MARKET_REPORT_BOOK_SQL = " UNION ALL ".join([
    _chapter("platform_decade_leaders", PLATFORM_DECADE_LEADERS_SQL, "decade, sales DESC, platform NULLS LAST", "decade || ' | ' || coalesce(platform, '')", "sales"),
    _chapter("decade_regional_sales", DECADE_REGIONAL_SALES_SQL, "decade", "decade", "total_sales"),
    _chapter("genre_publisher_top10", GENRE_PUBLISHER_TOP10_SQL, "rank", "coalesce(genre, '') || ' | ' || coalesce(publisher, '')", "sales"),
    _chapter("publisher_period_share", _period_share("publisher", ", rn"), "period, rn", "period || ' | ' || publisher", "share_pct"),
    _chapter("publisher_concentration", PUBLISHER_CONCENTRATION_SQL, "period", "period", "top5_share_pct"),
    _chapter("score_band_sales", SCORE_BAND_SALES_SQL, "min_score", "band", "avg_sales"),
    _chapter("acclaimed_best_sellers", ACCLAIMED_BEST_SELLERS_SQL, "rank", "coalesce(title, '') || ' | ' || coalesce(platform, '')", "sales"),
])


# Query name -> reference SQL, for the queries whose result the SQL states fully.
REFERENCE_SQL = {
    "delivery_mix_drift": DELIVERY_MIX_DRIFT_SQL,
    "duplicate_value_drift": DUPLICATE_VALUE_DRIFT_SQL,
    "source_revision_ranking": SOURCE_REVISION_RANKING_SQL,
    "release_month_sales": RELEASE_MONTH_SALES_SQL,
    "platform_family_generation_overlap": PLATFORM_FAMILY_GENERATION_OVERLAP_SQL,
    "game_master_build": GAME_MASTER_BUILD_SQL,
    "market_report_book": MARKET_REPORT_BOOK_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "game_series_sales": GAME_SERIES_SALES_SQL,
    "listing_gap_fill": LISTING_GAP_FILL_SQL,
    "platform_decade_leaders": PLATFORM_DECADE_LEADERS_SQL,
    "platform_decade_share_of_decade": PLATFORM_DECADE_SHARE_OF_DECADE_SQL,
    "decade_regional_sales": DECADE_REGIONAL_SALES_SQL,
    "genre_publisher_top10": GENRE_PUBLISHER_TOP10_SQL,
    "publisher_period_share": PUBLISHER_PERIOD_SHARE_SQL,
    "publisher_group_period_share": PUBLISHER_GROUP_PERIOD_SHARE_SQL,
    "publisher_concentration": PUBLISHER_CONCENTRATION_SQL,
    "score_band_sales": SCORE_BAND_SALES_SQL,
    "acclaimed_best_sellers": ACCLAIMED_BEST_SELLERS_SQL,
    "family_decade_share": FAMILY_DECADE_SHARE_SQL,
    "yearly_market_totals": YEARLY_MARKET_TOTALS_SQL,
    "genre_decade_mix": GENRE_DECADE_MIX_SQL,
    "regional_share_by_family": REGIONAL_SHARE_BY_FAMILY_SQL,
    "title_cross_platform_totals": TITLE_CROSS_PLATFORM_TOTALS_SQL,
    "family_exclusives": FAMILY_EXCLUSIVES_SQL,
    "platform_lifecycle": PLATFORM_LIFECYCLE_SQL,
    "publisher_yearly_rank": PUBLISHER_YEARLY_RANK_SQL,
    "platform_yoy_growth": PLATFORM_YOY_GROWTH_SQL,
    "developer_decade_leaders": DEVELOPER_DECADE_LEADERS_SQL,
    "quality_flags_by_year": QUALITY_FLAGS_BY_YEAR_SQL,
    "regional_sum_mismatch": REGIONAL_SUM_MISMATCH_SQL,
    "bronze_cardinality_profile": BRONZE_CARDINALITY_PROFILE_SQL,
    "layer_reconciliation": LAYER_RECONCILIATION_SQL,
    "unmapped_platform_codes": UNMAPPED_PLATFORM_CODES_SQL,
    "rule_violation_counts": RULE_VIOLATION_COUNTS_SQL,
    "duplicate_key_report": DUPLICATE_KEY_REPORT_SQL,
    "conflicting_title_attributes": CONFLICTING_TITLE_ATTRIBUTES_SQL,
    "manifest_validation": MANIFEST_VALIDATION_SQL,
    "lineage_summary": LINEAGE_SUMMARY_SQL,
    "title_dimension": TITLE_DIMENSION_SQL,
    "platform_dimension": PLATFORM_DIMENSION_SQL,
    "genre_dimension": GENRE_DIMENSION_SQL,
    "publisher_dimension": PUBLISHER_DIMENSION_SQL,
    "year_dimension": YEAR_DIMENSION_SQL,
    "gold_table_census": GOLD_TABLE_CENSUS_SQL,
    "referential_integrity_check": REFERENTIAL_INTEGRITY_CHECK_SQL,
    "silver_null_profile": SILVER_NULL_PROFILE_SQL,
    "null_profile_top15": NULL_PROFILE_TOP15_SQL,
    "regional_stack_series": REGIONAL_STACK_SERIES_SQL,
    "platform_leader_bars": PLATFORM_LEADER_BARS_SQL,
    "genre_publisher_bars": GENRE_PUBLISHER_BARS_SQL,
    "acclaimed_title_bars": ACCLAIMED_TITLE_BARS_SQL,
    "surrogate_key_collision_check": SURROGATE_KEY_COLLISION_CHECK_SQL,
}
