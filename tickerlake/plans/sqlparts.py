"""SQL fragments (DuckDB dialect) shared by the reference statements of the jobs."""


def utc_day(col: str) -> str:
    """UTC date of epoch seconds."""
    return f"(DATE '1970-01-01' + CAST(floor({col} / 86400) AS INTEGER))"


def utc_day_ms(col: str) -> str:
    """UTC date of epoch milliseconds."""
    return f"(DATE '1970-01-01' + CAST(floor({col} / 86400000) AS INTEGER))"


def after_underscore(col: str) -> str:
    """Text after the first '_', NULL when there is none."""
    return f"(CASE WHEN strpos({col}, '_') > 0 THEN substr({col}, strpos({col}, '_') + 1) END)"


THREAD = f"coalesce(submission_id, {after_underscore('link_id')})"

# One comment per id: smallest known retrieved_on, then created_utc, then the other columns (NULLs first).
DEDUP_COMMENTS = """
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY
            retrieved_on ASC NULLS LAST, created_utc ASC NULLS LAST, parent_id ASC NULLS FIRST,
            link_id ASC NULLS FIRST, author ASC NULLS FIRST, submission_id ASC NULLS FIRST, body ASC NULLS FIRST,
            subreddit ASC NULLS FIRST, edited ASC NULLS FIRST, author_premium ASC NULLS FIRST, locked ASC NULLS FIRST,
            total_awards_received ASC NULLS FIRST, all_awardings ASC NULLS FIRST, score ASC NULLS FIRST) AS rn
        FROM raw_comments WHERE id IS NOT NULL) WHERE rn = 1
"""

# One submission per id: largest retrieved_on, then largest num_comments.
LATEST_SUBMISSIONS = """
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST,
            num_comments DESC NULLS LAST, created_utc ASC NULLS FIRST, full_link ASC NULLS FIRST, title ASC NULLS FIRST) AS rn
        FROM raw_submissions WHERE id IS NOT NULL) WHERE rn = 1
"""

# One close per (ticker, UTC day): the greatest.
DAILY_CLOSES = f"SELECT ticker, {utc_day_ms('t')} AS date, max(c) AS close FROM daily_bars GROUP BY ALL"

# A run of Unicode white space (the White_Space property), for RE2.
WHITE_SPACE_RUN = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def lookup_text(col: str) -> str:
    """Matching form for symbol lookup: white space collapsed, ':' ';' removed, lower case, trimmed."""
    return f"trim(lower(replace(replace(regexp_replace({col}, '{WHITE_SPACE_RUN}', ' ', 'g'), ':', ''), ';', '')))"


def stop_list(words) -> str:
    return ", ".join(f"'{w}'" for w in words)


def noun_gated(comments_sql: str, stop_words) -> str:
    """Distinct (comment_id, ticker) mentions among ``comments_sql`` rows (id, body)."""
    return f"""
    SELECT DISTINCT c.comment_id, c.ticker FROM (
        SELECT t.comment_id, t.token, s.ticker FROM (
            SELECT DISTINCT id AS comment_id, unnest(string_split({lookup_text('body')}, ' ')) AS token FROM ({comments_sql})) t
        JOIN (SELECT DISTINCT upper(ticker) AS ticker, lower(ticker) AS token FROM ticker_listings
              WHERE market = 'stocks' AND upper(ticker) NOT IN ({stop_list(stop_words)})) s ON s.token = t.token) c
    WHERE NOT EXISTS (SELECT 1 FROM token_tags g WHERE g.comment_id = c.comment_id)
       OR EXISTS (SELECT 1 FROM token_tags g WHERE g.comment_id = c.comment_id AND g.pos IN ('NOUN', 'PROPN')
                  AND {lookup_text('g.token')} = c.token)
    """
