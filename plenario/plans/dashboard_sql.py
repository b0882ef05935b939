"""Reference SQL of the dashboard jobs, for DuckDB over the stored tables.

Each constant restates one job of ``plenario.plans.dashboard`` in plain SQL
over the tables registered as views under their names (``mention_records``,
``council_members``). The tests run both and compare the rows. The clean load
is spelled out once below and shared by every statement.
"""

from __future__ import annotations

# White space as Python's str.isspace() defines it, for RE2.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _text_or_nan(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} = '' THEN 'nan' ELSE {_strip(col)} END"


COERCED = f"""
coerced AS (
  SELECT row_no AS row_id,
         CASE WHEN regexp_full_match({_strip('session_date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST({_strip('session_date')} AS DATE) END AS session_date,
         {_text_or_nan('bill_id')} AS bill_id,
         {_text_or_nan('author')} AS author,
         {_text_or_nan('status')} AS status,
         CASE WHEN votes IS NULL OR votes IN ('', 'N/A') THEN NULL ELSE votes END AS votes,
         NULLIF(attendees, '') AS attendees,
         NULLIF(source, '') AS source,
         session_date AS raw_date
  FROM mention_records
)"""

CLEAN = COERCED + """,
clean AS (
  SELECT row_id, session_date, bill_id, author, status, votes, attendees, source,
         CAST(year(session_date) AS INTEGER) AS year, CAST(month(session_date) AS INTEGER) AS month,
         strftime(session_date, '%B') AS month_name, CAST(quarter(session_date) AS INTEGER) AS quarter
  FROM coerced WHERE session_date >= DATE '2024-01-01'
)"""

DEDUP = CLEAN + """,
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY bill_id, source ORDER BY row_id) AS rn FROM clean) WHERE rn = 1
)"""

SAVED_VIEW = CLEAN + """,
filtered AS (
  SELECT * FROM clean
  WHERE session_date BETWEEN (SELECT max(session_date) FROM clean) - INTERVAL 90 DAY AND (SELECT max(session_date) FROM clean)
    AND author IN ('Beto da Feira', 'Alda Correia', 'Gil Barreto')
    AND status IN ('Aprovado (Votação Simbólica)', 'Não identificado')
    AND regexp_matches(bill_id, '/2025', 'i')
)"""

APPROVED = "contains(lower(status), 'aprovado')"

# Load steps ----------------------------------------------------------------------

COERCE_AND_TRIM = "WITH " + COERCED + " SELECT row_id, session_date, bill_id, author, status FROM coerced"

VALID_SESSIONS = ("WITH " + COERCED + " SELECT row_id, session_date, bill_id, author, status FROM coerced "
                  "WHERE session_date >= DATE '2024-01-01'")

CALENDAR_COLUMNS = "WITH " + CLEAN + " SELECT row_id, session_date, year, month, month_name, quarter FROM clean"

CLEAN_MENTIONS = "WITH " + CLEAN + " SELECT * FROM clean"

CLEAN_REJECTS = "WITH " + COERCED + """
SELECT row_id, raw_date, CASE WHEN session_date IS NULL THEN 'bad_date' ELSE 'before_cutoff' END AS reason
FROM coerced WHERE session_date IS NULL OR session_date < DATE '2024-01-01'"""

# Filters -------------------------------------------------------------------------

PERIOD_FILTER = "WITH " + CLEAN + """
SELECT * FROM clean WHERE session_date >= (SELECT max(session_date) FROM clean) - INTERVAL 30 DAY"""

AUTHOR_FILTER = "WITH " + CLEAN + " SELECT * FROM clean WHERE author IN ('Beto da Feira', 'Célia Prado')"

STATUS_FILTER = "WITH " + CLEAN + " SELECT * FROM clean WHERE status IN ('Rejeitado', 'Em Discussão')"

BILL_FILTER = "WITH " + CLEAN + " SELECT * FROM clean WHERE regexp_matches(bill_id, '26/2025', 'i')"

AUTHOR_LOOKUP = "WITH " + CLEAN + " SELECT DISTINCT author FROM clean WHERE contains(lower(author), 'tavares')"

SEARCH_HITS = CLEAN + """,
hits AS (
  SELECT * FROM clean
  WHERE regexp_matches(bill_id, 'feira', 'i') OR regexp_matches(author, 'feira', 'i')
     OR regexp_matches(status, 'feira', 'i')
)"""

SEARCH_MENTIONS = "WITH " + SEARCH_HITS + " SELECT * FROM hits"

DASHBOARD_FILTERS = "WITH " + SAVED_VIEW + " SELECT * FROM filtered"

# Indicators and reports ----------------------------------------------------------

DATE_BOUNDS = "WITH " + CLEAN + " SELECT min(session_date) AS min_date, max(session_date) AS max_date FROM clean"

FACET_VALUES = "WITH " + CLEAN + """,
facets AS (
  SELECT DISTINCT 'author' AS facet, author AS value FROM clean
  UNION ALL SELECT DISTINCT 'status', status FROM clean
  UNION ALL SELECT DISTINCT 'bill', bill_id FROM clean
)
SELECT facet, value, CAST(row_number() OVER (PARTITION BY facet ORDER BY value) AS INTEGER) AS rank FROM facets"""

KPI_EVENT_COUNT = "WITH " + SAVED_VIEW + """
SELECT (SELECT count(*) FROM filtered) AS n_events,
       NULLIF((SELECT count(*) FROM filtered) - (SELECT count(*) FROM clean), 0) AS delta"""

KPI_DISTINCT_COUNTS = ("WITH " + CLEAN + " SELECT count(DISTINCT bill_id) AS n_bills, "
                       "count(DISTINCT session_date) AS n_sessions FROM clean")

KPI_APPROVAL_RATE = "WITH " + CLEAN + f"""
SELECT count(*) FILTER (WHERE {APPROVED}) AS n_approved,
       coalesce(CAST(count(*) FILTER (WHERE {APPROVED}) AS DOUBLE) / NULLIF(count(*), 0) * 100, 0) AS approval_pct
FROM clean"""


def _status_distribution(view: str) -> str:
    return f"""
SELECT status, n, CAST(n AS DOUBLE) / sum(n) OVER () * 100 AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, status) AS INTEGER) AS rank
FROM (SELECT status, count(*) AS n FROM {view} GROUP BY status)"""


STATUS_DISTRIBUTION = "WITH " + CLEAN + _status_distribution("clean")

MONTHLY_COUNTS = ("WITH " + CLEAN + " SELECT CAST(date_trunc('month', session_date) AS DATE) AS month_start, "
                  "count(*) AS n FROM clean GROUP BY 1")

AUTHOR_PROFILE_BODY = f"""
SELECT author, count(*) AS n, count(*) FILTER (WHERE {APPROVED}) AS n_approved,
       CAST(count(*) FILTER (WHERE {APPROVED}) AS DOUBLE) / count(*) * 100 AS approval_pct,
       min(session_date) AS first_date, max(session_date) AS last_date
FROM clean GROUP BY author"""

AUTHOR_PROFILE = "WITH " + CLEAN + AUTHOR_PROFILE_BODY

AUTHOR_STATUS_COUNTS = "WITH " + CLEAN + """
SELECT author, status, n, CAST(n AS DOUBLE) / sum(n) OVER (PARTITION BY author) * 100 AS pct
FROM (SELECT author, status, count(*) AS n FROM clean GROUP BY author, status)"""

AUTHOR_MONTHLY_COUNTS = ("WITH " + CLEAN + " SELECT author, CAST(date_trunc('month', session_date) AS DATE) "
                         "AS month_start, count(*) AS n FROM clean GROUP BY 1, 2")

ACTIVITY_PIVOT = "WITH " + CLEAN + """
SELECT month, count(*) FILTER (WHERE year = 2024) AS y2024, count(*) FILTER (WHERE year = 2025) AS y2025,
       count(*) FILTER (WHERE year = 2026) AS y2026
FROM clean WHERE year IN (2024, 2025, 2026) GROUP BY month"""

TOP_AUTHORS = "WITH " + CLEAN + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, author) AS INTEGER) AS rank, author, n
FROM (SELECT author, count(*) AS n FROM clean GROUP BY author) ORDER BY n DESC, author LIMIT 10"""

MOST_ACTIVE_AUTHOR = "WITH " + SAVED_VIEW + """,
top AS (SELECT author, count(*) AS n FROM filtered GROUP BY author ORDER BY n DESC, author LIMIT 1)
SELECT coalesce((SELECT author FROM top), 'N/A') AS author,
       coalesce((SELECT regexp_extract(author, '^[^\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*') FROM top), 'N/A') AS first_word,
       (SELECT n FROM top) AS n"""

APPROVAL_RANKING = "WITH " + CLEAN + ", profile AS (" + AUTHOR_PROFILE_BODY + """)
SELECT CAST(row_number() OVER (ORDER BY approval_pct DESC, author) AS INTEGER) AS rank,
       author, approval_pct, n, n_approved
FROM profile WHERE n >= 3 ORDER BY approval_pct DESC, author LIMIT 10"""

AUTHOR_BILLS = "WITH " + CLEAN + """
SELECT row_number() OVER (ORDER BY session_date DESC, row_id) AS position, session_date, bill_id, status
FROM clean WHERE author = 'Beto da Feira'"""

SORTED_DETAIL = "WITH " + CLEAN + """
SELECT row_number() OVER (ORDER BY session_date DESC, row_id) AS position,
       session_date, bill_id, author, status, attendees, source FROM clean"""

_HEADLINE = f"""count(*) AS n_events, count(DISTINCT bill_id) AS n_bills, count(DISTINCT session_date) AS n_sessions,
       count(*) FILTER (WHERE {APPROVED}) AS n_approved,
       coalesce(CAST(count(*) FILTER (WHERE {APPROVED}) AS DOUBLE) / NULLIF(count(*), 0) * 100, 0) AS approval_pct"""

PRESET_PERIOD_KPIS = "WITH " + CLEAN + f""",
top AS (SELECT max(session_date) AS d FROM clean),
presets AS (SELECT * FROM (VALUES ('last_30', 30), ('last_90', 90), ('last_180', 180), ('all', NULL)) p(preset, days))
SELECT p.preset, {_HEADLINE.replace('count(*)', 'count(c.row_id)').replace('FILTER', 'FILTER')}
FROM presets p LEFT JOIN clean c
  ON p.days IS NULL OR c.session_date >= (SELECT d FROM top) - p.days
GROUP BY p.preset"""

DASHBOARD_KPIS = "WITH " + SAVED_VIEW + f""",
top AS (SELECT author, count(*) AS n FROM filtered GROUP BY author ORDER BY n DESC, author LIMIT 1),
figures AS (SELECT {_HEADLINE} FROM filtered)
SELECT n_events, NULLIF(n_events - (SELECT count(*) FROM clean), 0) AS delta, n_bills, n_sessions, n_approved,
       approval_pct,
       coalesce((SELECT regexp_extract(author, '^[^ ]*') FROM top), 'N/A') AS top_author_word,
       (SELECT n FROM top) AS top_author_n,
       (SELECT max(session_date) FROM clean) AS max_date
FROM figures"""

APPROX_MONTHLY_DISTINCT_BILLS = ("WITH " + CLEAN + " SELECT CAST(date_trunc('month', session_date) AS DATE) "
                                 "AS month_start, CAST(count(DISTINCT bill_id) AS DOUBLE) AS n_bills_est "
                                 "FROM clean GROUP BY 1")

APPROX_AUTHOR_DISTINCT_BILLS = ("WITH " + CLEAN + " SELECT author, CAST(count(DISTINCT bill_id) AS DOUBLE) "
                                "AS n_bills_est, CAST(count(DISTINCT session_date) AS DOUBLE) AS n_sessions_est "
                                "FROM clean GROUP BY author")

# Histories -------------------------------------------------------------------------

_CHOSEN = SAVED_VIEW + """,
history AS (SELECT * FROM clean WHERE bill_id IN (SELECT bill_id FROM filtered))"""

BILL_LIFECYCLE = "WITH " + _CHOSEN + """
SELECT bill_id, arg_min(author, (session_date, row_id)) AS author,
       arg_max(status, (session_date, row_id)) AS current_status,
       CAST(max(session_date) - min(session_date) AS INTEGER) AS days_in_process
FROM history GROUP BY bill_id"""

BILL_TIMELINE = "WITH " + _CHOSEN + """
SELECT bill_id, CAST(row_number() OVER (PARTITION BY bill_id ORDER BY session_date, row_id) AS INTEGER) AS step,
       session_date, status,
       CASE status WHEN 'Aprovado (Votação Simbólica)' THEN '✅' WHEN 'Em Discussão' THEN '💬'
                   WHEN 'Não identificado' THEN '❓' WHEN 'Encaminhado para Comissão' THEN '📤'
                   WHEN 'Rejeitado' THEN '❌' ELSE '📋' END AS marker,
       source
FROM history"""

SEARCH_SUMMARY = "WITH " + SEARCH_HITS + """
SELECT bill_id, arg_min(author, row_id) AS author, arg_max(status, row_id) AS current_status,
       min(session_date) AS first_date, max(session_date) AS last_date
FROM hits GROUP BY bill_id"""

SEARCH_HISTORY = "WITH " + SEARCH_HITS + """
SELECT bill_id, CAST(row_number() OVER (PARTITION BY bill_id ORDER BY session_date, row_id) AS INTEGER) AS step,
       session_date, status, source
FROM hits"""

STATUS_REVERSALS = "WITH " + CLEAN + f""",
ordered AS (
  SELECT bill_id, session_date, {APPROVED} AS approved,
         lag({APPROVED}) OVER (PARTITION BY bill_id ORDER BY session_date, row_id) AS prev_approved,
         row_number() OVER (PARTITION BY bill_id ORDER BY session_date, row_id) AS pos
  FROM clean
)
SELECT bill_id, count(*) AS n_reversals, arg_min(session_date, pos) AS first_reversal_date
FROM ordered WHERE prev_approved AND NOT approved GROUP BY bill_id"""

STATUS_TRANSITIONS = "WITH " + CLEAN + """,
ordered AS (
  SELECT *, lag(status) OVER bill AS from_status, lag(session_date) OVER bill AS from_date FROM clean
  WINDOW bill AS (PARTITION BY bill_id ORDER BY session_date, row_id)
)
SELECT from_status, status AS to_status, count(*) AS n, count(DISTINCT bill_id) AS n_bills,
       avg(session_date - from_date) AS mean_days
FROM ordered WHERE from_status <> status GROUP BY from_status, status"""

BILL_OUTCOME_LATENCY = "WITH " + CLEAN + f"""
SELECT bill_id, min(session_date) AS first_date, min(session_date) FILTER (WHERE {APPROVED}) AS first_approved_date,
       CAST(min(session_date) FILTER (WHERE {APPROVED}) - min(session_date) AS INTEGER) AS days_to_approval
FROM clean GROUP BY bill_id HAVING count(*) FILTER (WHERE {APPROVED}) > 0"""

# Pairs -----------------------------------------------------------------------------

_SESSION_AUTHORS = CLEAN + """,
sa AS (SELECT session_date, author, min(row_id) AS first_row FROM clean GROUP BY session_date, author)"""

SESSION_AUTHOR_PAIRS = "WITH " + _SESSION_AUTHORS + """
SELECT a.author AS author_1, b.author AS author_2, a.session_date
FROM sa a JOIN sa b ON a.session_date = b.session_date AND a.author < b.author"""


def _top_pairs(condition: str) -> str:
    return "WITH " + _SESSION_AUTHORS + f""",
pairs AS (SELECT a.author AS author_1, b.author AS author_2, count(*) AS n_sessions
          FROM sa a JOIN sa b ON a.session_date = b.session_date AND {condition} GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n_sessions DESC, author_1, author_2) AS INTEGER) AS rank,
       author_1, author_2, n_sessions, author_1 || ' & ' || author_2 AS label
FROM pairs ORDER BY n_sessions DESC, author_1, author_2 LIMIT 10"""


TOP_PARTNERSHIPS = _top_pairs("a.author < b.author")
TOP_PARTNERSHIPS_ORIENTED = _top_pairs("a.first_row < b.first_row")

# De-duplicated table reports ----------------------------------------------------------

DEDUP_MENTIONS = "WITH " + DEDUP + " SELECT * FROM dedup"

DUPLICATE_REPORT = "WITH " + DEDUP + """
SELECT (SELECT count(*) FROM clean) AS n_before, (SELECT count(*) FROM dedup) AS n_after,
       (SELECT count(*) FROM clean) - (SELECT count(*) FROM dedup) AS n_dropped"""

MENTION_STATUS_DISTRIBUTION = "WITH " + DEDUP + _status_distribution("dedup")

MENTION_MONTHLY_COUNTS = ("WITH " + DEDUP + " SELECT CAST(date_trunc('month', session_date) AS DATE) "
                          "AS month_start, count(*) AS n FROM dedup GROUP BY 1")

MENTION_TOP_AUTHORS = "WITH " + DEDUP + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, author) AS INTEGER) AS rank, author, n
FROM (SELECT author, count(*) AS n FROM dedup GROUP BY author) ORDER BY n DESC, author LIMIT 10"""

CHRONOLOGICAL_PREVIEW = "WITH " + DEDUP + """
SELECT CAST(row_number() OVER (ORDER BY session_date, row_id) AS INTEGER) AS position,
       row_id, session_date, bill_id, author, status, source
FROM dedup ORDER BY session_date, row_id LIMIT 30"""

_COMPLETE = ("coalesce(status <> 'Não identificado', true) AND "
             "coalesce(attendees <> 'Chamada não identificada', true)")

QUALITY_SCORE = "WITH " + DEDUP + f"""
SELECT count(*) FILTER (WHERE {_COMPLETE}) AS complete, count(*) AS n,
       CAST(count(*) FILTER (WHERE {_COMPLETE}) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS quality_pct
FROM dedup"""

QUALITY_BY_SOURCE = "WITH " + DEDUP + f"""
SELECT source, count(*) AS n, count(*) FILTER (WHERE status = 'Não identificado') AS n_unknown,
       count(*) FILTER (WHERE attendees = 'Chamada não identificada') AS n_no_roll_call,
       count(*) FILTER (WHERE {_COMPLETE}) AS n_complete,
       CAST(count(*) FILTER (WHERE {_COMPLETE}) AS DOUBLE) / count(*) * 100 AS quality_pct
FROM dedup WHERE source IS NOT NULL GROUP BY source"""

SUMMARY_REPORT = "WITH " + DEDUP + f""",
m AS (
  SELECT count(*) AS rows_, count(DISTINCT bill_id) AS bills, count(DISTINCT author) AS authors,
         min(session_date) AS first_d, max(session_date) AS last_d,
         count(*) FILTER (WHERE contains(status, 'Aprovado')) AS approved,
         count(*) FILTER (WHERE status = 'Em Discussão') AS discussion,
         count(*) FILTER (WHERE contains(status, 'Encaminhado')) AS referred,
         count(*) FILTER (WHERE status = 'Não identificado') AS unknown,
         CAST(count(*) FILTER (WHERE {_COMPLETE}) AS DOUBLE) / NULLIF(count(*), 0) * 100 AS quality
  FROM dedup
)
SELECT * FROM (
  SELECT 1 AS ordinal, 'rows' AS metric, CAST(rows_ AS VARCHAR) AS value FROM m
  UNION ALL SELECT 2, 'distinct_bills', CAST(bills AS VARCHAR) FROM m
  UNION ALL SELECT 3, 'distinct_authors', CAST(authors AS VARCHAR) FROM m
  UNION ALL SELECT 4, 'first_date', strftime(first_d, '%d/%m/%Y') FROM m
  UNION ALL SELECT 5, 'last_date', strftime(last_d, '%d/%m/%Y') FROM m
  UNION ALL SELECT 6, 'period_days', CAST(last_d - first_d AS VARCHAR) FROM m
  UNION ALL SELECT 7, 'approved', CAST(approved AS VARCHAR) FROM m
  UNION ALL SELECT 8, 'under_discussion', CAST(discussion AS VARCHAR) FROM m
  UNION ALL SELECT 9, 'referred', CAST(referred AS VARCHAR) FROM m
  UNION ALL SELECT 10, 'unknown', CAST(unknown AS VARCHAR) FROM m
  UNION ALL SELECT 11, 'quality_pct', printf('%.1f', quality) || '%' FROM m
)"""

# Checks against the roster ------------------------------------------------------------

UNKNOWN_AUTHORS = "WITH " + CLEAN + """
SELECT author, count(*) AS n FROM clean WHERE author NOT IN (SELECT member FROM council_members) GROUP BY author"""

_NAMES = CLEAN + f""",
names AS (
  SELECT DISTINCT row_id, session_date, source, name FROM (
    SELECT row_id, session_date, source, {_strip('unnest(string_split(attendees, \', \'))')} AS name
    FROM clean WHERE attendees IS NOT NULL)
  WHERE name <> '' AND name <> 'Chamada não identificada'
)"""

MEMBER_ATTENDANCE = "WITH " + _NAMES + """
SELECT name, count(DISTINCT session_date) AS n_sessions, count(*) AS n_rows FROM names GROUP BY name"""

ATTENDEE_ROSTER_CHECK = "WITH " + _NAMES + """
SELECT name, count(*) AS n_rows, count(DISTINCT source) AS n_sources FROM names
WHERE name NOT IN (SELECT member FROM council_members) GROUP BY name"""

# Export -----------------------------------------------------------------------------

FILTERED_EXPORT = "WITH " + CLEAN + """
SELECT row_number() OVER (ORDER BY session_date DESC, row_id) AS position,
       session_date, bill_id, author, status, votes, attendees, source, year, month, month_name, quarter
FROM clean"""

# Repair and whole selection ----------------------------------------------------------

CANONICAL_MENTIONS = "WITH " + CLEAN + """,
spellings AS (SELECT member, member_rank, lower(unnest(aliases)) AS alias FROM council_members),
aliases AS (SELECT alias, arg_min(member, member_rank) AS member FROM spellings GROUP BY alias)
SELECT row_id, session_date,
       CASE WHEN regexp_full_match(bill_id, '[0-9]+/[0-9]+') THEN regexp_replace(bill_id, '^0+([0-9])', '\\1') ELSE bill_id END AS bill_id,
       coalesce(m.member, a.member, author) AS author, coalesce(m.member, a.member) IS NOT NULL AS is_member,
       status, votes, attendees, source, year, month, month_name, quarter
FROM clean LEFT JOIN council_members m ON author = m.member LEFT JOIN aliases a ON lower(author) = a.alias"""

SELECTION_REPORT = "WITH " + SAVED_VIEW + f""",
statuses AS ({_status_distribution("filtered")}),
profile AS ({AUTHOR_PROFILE_BODY.replace("FROM clean", "FROM filtered")}),
cells AS (SELECT y || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS label, count(*) FILTER (WHERE year = y) AS n
          FROM filtered, (VALUES (2024), (2025), (2026)) years(y) WHERE year BETWEEN 2024 AND 2026 GROUP BY y, month),
sessions AS (SELECT DISTINCT session_date, author FROM filtered),
pairs AS (SELECT a.author AS author_1, b.author AS author_2, count(*) AS n
          FROM sessions a JOIN sessions b ON a.session_date = b.session_date AND a.author < b.author GROUP BY ALL)
SELECT 'status_distribution' AS report, rank, status AS label, n, pct, NULL AS first_date, NULL AS last_date FROM statuses
UNION ALL SELECT 'monthly_counts', row_number() OVER (ORDER BY label), label, count(*), NULL, NULL, NULL
          FROM (SELECT strftime(session_date, '%Y-%m') AS label FROM filtered) GROUP BY label
UNION ALL SELECT 'author_profile', row_number() OVER (ORDER BY author), author, n, approval_pct, first_date, last_date FROM profile
UNION ALL SELECT 'activity_pivot', row_number() OVER (ORDER BY label), label, n, NULL, NULL, NULL FROM cells
UNION ALL (SELECT 'top_authors', row_number() OVER (ORDER BY n DESC, author) AS r, author, n, NULL, NULL, NULL FROM profile ORDER BY r LIMIT 10)
UNION ALL (SELECT 'approval_ranking', row_number() OVER (ORDER BY approval_pct DESC, author) AS r, author, n, approval_pct, NULL, NULL
           FROM profile WHERE n >= 3 ORDER BY r LIMIT 10)
UNION ALL (SELECT 'top_partnerships', row_number() OVER (ORDER BY n DESC, author_1, author_2) AS r, author_1 || ' & ' || author_2, n, NULL, NULL, NULL
           FROM pairs ORDER BY r LIMIT 10)"""
