"""Reference SQL of the jobs whose results plain SQL can state.

Each ``sql/<job>.sql`` file computes, in DuckDB's dialect over the landed
tables registered as views under their table names, the same result as the
job of that name.  The tests run both and compare them.

The cleaning rules are long expressions shared by many queries, so the files
refer to them as ``{{clean_history}}``, ``{{clean_live}}`` and
``{{merged_quotes}}``; :func:`reference_sql` substitutes the subqueries
defined here.
"""

from __future__ import annotations

import re
from importlib import resources

# Unicode White_Space code points (the same set the Spark cleaning strips).
_SPACE_CODES = [9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197,
                8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]
SPACES = "||".join(f"chr({c})" for c in _SPACE_CODES)


def strip(col: str) -> str:
    return f"trim({col}, {SPACES})"


def title(col: str) -> str:
    s = strip(col)
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"regexp_extract_all({s}, '(\\p{{L}}+|[^\\p{{L}}]+)', 1), "
            f"lambda r: CASE WHEN regexp_matches(r, '^\\p{{L}}') "
            f"THEN upper(substring(r, 1, 1)) || lower(substring(r, 2)) ELSE r END), '') END")


def date(col: str) -> str:
    s = strip(col)
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({s}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({s}, '%d/%m/%Y') AS DATE) END")


def price(col: str) -> str:
    s = strip(col)
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({s} AS DOUBLE) END"


def _parsed(source: str, keep: str, recase: bool = True) -> str:
    name = title if recase else strip
    return (f"SELECT {keep}, {name('state')} AS state, {name('district')} AS district, "
            f"{name('market')} AS market, {name('commodity')} AS commodity, variety, grade, "
            f"{date('arrival_date')} AS arrival_date, {price('min_price')} AS min_price, "
            f"{price('max_price')} AS max_price, {price('modal_price')} AS modal_price, "
            f"arrival_date AS raw_date, modal_price AS raw_price FROM {source}")


_LIVE_RECORDS = ("(SELECT page_id, fetched_at, unnest(range(len(records))) AS pos, "
                 "unnest(records) AS rec FROM live_pages)")
_LIVE_FLAT = (f"(SELECT page_id, fetched_at, CAST(pos AS INTEGER) AS pos, rec.state AS state, "
              f"rec.district AS district, rec.market AS market, rec.commodity AS commodity, "
              f"rec.variety AS variety, rec.grade AS grade, rec.arrival_date AS arrival_date, "
              f"rec.min_price AS min_price, rec.max_price AS max_price, "
              f"rec.modal_price AS modal_price FROM {_LIVE_RECORDS})")

SNIPPETS = {
    "parsed_history": _parsed("price_quotes", "line_id"),
    "parsed_live": _parsed(_LIVE_FLAT, "page_id, fetched_at, pos"),
}
SNIPPETS["clean_history"] = (
    "SELECT line_id AS seq, 0 AS source_rank, state, district, market, commodity, variety, "
    "grade, arrival_date, min_price, max_price, modal_price "
    f"FROM ({SNIPPETS['parsed_history']}) WHERE arrival_date IS NOT NULL "
    "AND modal_price IS NOT NULL AND modal_price > 0")
SNIPPETS["clean_live"] = (
    "SELECT page_id, pos, fetched_at, 1 AS source_rank, state, district, market, commodity, "
    "variety, grade, arrival_date, min_price, max_price, modal_price "
    f"FROM ({SNIPPETS['parsed_live']}) WHERE arrival_date IS NOT NULL "
    "AND modal_price IS NOT NULL AND modal_price > 0")
SNIPPETS["merged_quotes"] = (
    "SELECT state, district, market, commodity, arrival_date, variety, grade, min_price, "
    "max_price, modal_price, source, seq, page_id, pos FROM ("
    "SELECT *, row_number() OVER (PARTITION BY state, commodity, district, market, arrival_date "
    "ORDER BY source_rank DESC, fetched_at DESC NULLS LAST, page_id DESC NULLS LAST, "
    "pos DESC NULLS LAST, seq DESC NULLS LAST) AS rn FROM ("
    "SELECT state, district, market, commodity, arrival_date, variety, grade, min_price, "
    "max_price, modal_price, 'history' AS source, seq, NULL::BIGINT AS page_id, "
    "NULL::INTEGER AS pos, NULL::TIMESTAMPTZ AS fetched_at, 0 AS source_rank "
    f"FROM ({SNIPPETS['clean_history']}) UNION ALL "
    "SELECT state, district, market, commodity, arrival_date, variety, grade, min_price, "
    "max_price, modal_price, 'live', NULL::BIGINT, page_id, pos, fetched_at, 1 "
    f"FROM ({SNIPPETS['clean_live']}))) WHERE rn = 1")
SNIPPETS["daily_mean_prices"] = (
    "SELECT state, district, commodity, arrival_date, avg(modal_price) AS modal_price, "
    f"count(*) AS n_quotes FROM ({SNIPPETS['merged_quotes']}) "
    "GROUP BY state, district, commodity, arrival_date")


_EXPRESSIONS = {"STRIP": strip, "TITLE": title, "DATE": date, "PRICE": price}


def _fragments() -> dict[str, str]:
    """Shared subqueries kept as ``sql/_<name>.sql`` files (not jobs themselves)."""
    folder = resources.files("cropcast.plans") / "sql"
    return {f.name[:-4]: f.read_text() for f in folder.iterdir()
            if f.name.startswith("_") and f.name.endswith(".sql")}


def expand(sql: str) -> str:
    """Substitute ``{{name}}`` subqueries and ``{{FN:column}}`` cleaning expressions."""
    # Backwards by name, so that a fragment may use those that sort before it.
    for name, body in sorted(_fragments().items(), reverse=True):
        sql = sql.replace("{{" + name + "}}", "(" + body.strip() + "\n)")
    for name, body in SNIPPETS.items():
        sql = sql.replace("{{" + name + "}}", f"({body})")
    return re.sub(r"\{\{(STRIP|TITLE|DATE|PRICE):([^}]+)\}\}",
                  lambda m: _EXPRESSIONS[m.group(1)](m.group(2)), sql)


def reference_sql() -> dict[str, str]:
    """Job name to SQL text, for every job with a reference query."""
    folder = resources.files("cropcast.plans") / "sql"
    return {f.name[:-4]: expand(f.read_text()) for f in folder.iterdir()
            if f.name.endswith(".sql") and not f.name.startswith("_")}
