"""Reference SQL (DuckDB) for the queries on trading sessions and on posts over time.

Each statement computes what the query of the same purpose in :mod:`tickerpulse.plans.catalog` returns.
"""

from tickerpulse.plans.reference_sql import DAILY_MENTIONS, LATEST_POSTS, REFRESHED_PRICES, TITLE_SCORES

_FIRST_ROWS = "SELECT DISTINCT ON (id) * FROM posts ORDER BY id, retrieved_utc"

_SESSIONS = "SELECT closes_utc, min(trade_date) AS trade_date FROM trading_days GROUP BY 1"

_NUMBERED = """SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS i, lead(trade_date) OVER (ORDER BY trade_date) AS next_date
FROM (SELECT DISTINCT trade_date FROM trading_days)"""

SESSION_SENTIMENT = f"""
WITH fresh AS (SELECT * FROM ({_FIRST_ROWS}) WHERE is_self AND NOT stickied),
toks AS (
  SELECT DISTINCT id, unnest(regexp_extract_all(upper(title || ' ; ' || coalesce(selftext, '')),
                                                '[\\p{{L}}\\p{{N}}]+(?:\\.[\\p{{L}}\\p{{N}}]+)*')) AS tok FROM fresh),
named AS (
  SELECT DISTINCT f.id, w.ticker, f.title, f.retrieved_utc
  FROM toks JOIN (SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL) w ON tok = upper(w.ticker) JOIN fresh f USING (id)),
placed AS (SELECT n.*, s.trade_date FROM named n ASOF JOIN ({_SESSIONS}) s ON s.closes_utc >= n.retrieved_utc),
sentiment AS (
  SELECT ticker, trade_date, count(*) AS posts, sum(CAST(round(compound * 10000) AS BIGINT)) / (10000.0 * count(*)) AS compound
  FROM placed JOIN ({TITLE_SCORES}) USING (title) GROUP BY 1, 2),
prices AS ({REFRESHED_PRICES})
SELECT s.ticker, s.trade_date, s.posts, s.compound, CASE WHEN now.adj_close <> 0 THEN later.adj_close / now.adj_close - 1 END AS next_ret
FROM sentiment s JOIN ({_NUMBERED}) d USING (trade_date)
LEFT JOIN prices now ON now.ticker = s.ticker AND now.trade_date = s.trade_date
LEFT JOIN prices later ON later.ticker = s.ticker AND later.trade_date = d.next_date
"""

SENTIMENT_LEAD_LAG = f"""
WITH days AS ({_NUMBERED}), bars AS (SELECT ticker, i, adj_close FROM ({REFRESHED_PRICES}) JOIN days USING (trade_date)),
returns AS (
  SELECT b.ticker, b.i, b.adj_close / a.adj_close - 1 AS ret FROM bars b JOIN bars a ON a.ticker = b.ticker AND a.i = b.i - 1
  WHERE a.adj_close <> 0),
pairs AS (
  SELECT s.ticker, CAST(lag AS INT) AS lag, s.compound, r.ret
  FROM ({SESSION_SENTIMENT}) s JOIN days USING (trade_date) CROSS JOIN range(-5, 6) l(lag)
  LEFT JOIN returns r ON r.ticker = s.ticker AND r.i = days.i + lag)
SELECT ticker, lag, count(ret) AS n,
       CASE WHEN count(ret) >= 3 AND min(compound) FILTER (ret IS NOT NULL) < max(compound) FILTER (ret IS NOT NULL) AND min(ret) < max(ret)
            THEN corr(compound, ret) END AS corr
FROM pairs GROUP BY 1, 2
"""

PRICE_GAPS = f"""
WITH days AS ({_NUMBERED}), prices AS ({REFRESHED_PRICES}),
expected AS (
  SELECT t.ticker, d.trade_date, d.i FROM (SELECT ticker, min(trade_date) AS first FROM prices GROUP BY 1) t JOIN days d ON d.trade_date > t.first),
missing AS (
  SELECT *, i - row_number() OVER (PARTITION BY ticker ORDER BY i) AS run FROM expected ANTI JOIN prices USING (ticker, trade_date))
SELECT ticker, min(trade_date) AS first_missing, max(trade_date) AS last_missing, count(*) AS missing_days,
       max(i) = (SELECT max(i) FROM days) AS is_open
FROM missing GROUP BY ticker, run
"""

POST_VERSIONS = """
WITH pulls AS (
  SELECT DISTINCT ON (id, retrieved_utc) id, retrieved_utc, title, selftext, author.name AS author_name, stickied, ups, num_comments
  FROM posts ORDER BY id, retrieved_utc),
marked AS (
  SELECT *, row_number() OVER w = 1 OR (title, selftext, author_name, stickied) IS DISTINCT FROM
            (lag(title) OVER w, lag(selftext) OVER w, lag(author_name) OVER w, lag(stickied) OVER w) AS new
  FROM pulls WINDOW w AS (PARTITION BY id ORDER BY retrieved_utc)),
numbered AS (SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY id ORDER BY retrieved_utc) AS run FROM marked),
runs AS (
  SELECT id, run, min(retrieved_utc) AS valid_from, arg_min((title, selftext, author_name, stickied), retrieved_utc) AS s,
         count(*) AS n_pulls, arg_max((ups, num_comments), retrieved_utc) AS c
  FROM numbered GROUP BY 1, 2)
SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY run) AS valid_to, s[1] AS title, s[2] AS selftext,
       s[3] AS author_name, s[4] AS stickied, n_pulls, c[1] AS ups, c[2] AS num_comments
FROM runs
"""

WATCHLIST_CANDIDATES = f"""
WITH tags AS (
  SELECT id, author.name AS author_name, created_utc,
         unnest(regexp_extract_all(title || ' ; ' || coalesce(selftext, '') || ' ', '\\$([A-Za-z]{{1,5}}(\\.[A-Za-z])?)([^\\p{{L}}\\p{{Nd}}])', 1)) AS tag
  FROM ({LATEST_POSTS}))
SELECT upper(tag) AS ticker, count(DISTINCT id) AS posts, count(DISTINCT author_name) AS authors,
       min(CAST(make_timestamp(CAST(trunc(created_utc * 1000000) AS BIGINT)) AS DATE)) AS first_date,
       max(CAST(make_timestamp(CAST(trunc(created_utc * 1000000) AS BIGINT)) AS DATE)) AS last_date
FROM tags WHERE upper(tag) NOT IN (SELECT upper(ticker) FROM watchlist WHERE ticker IS NOT NULL) GROUP BY 1
"""

MENTION_SPIKES = f"""
WITH daily AS ({DAILY_MENTIONS}),
base AS (
  SELECT a.ticker, a.post_date, a.posts, coalesce(sum(b.posts), 0) AS s, coalesce(sum(b.posts * b.posts), 0) AS q
  FROM daily a LEFT JOIN daily b ON b.ticker = a.ticker AND b.post_date BETWEEN a.post_date - 28 AND a.post_date - 1 GROUP BY 1, 2, 3)
SELECT ticker, post_date, posts, s / 28 AS base_mean, sqrt(28 * q - s * s) / 28 AS base_sd
FROM base WHERE posts >= 5 AND post_date - (SELECT min(post_date) FROM daily) >= 28
  AND 28 * posts > s AND (28 * posts - s) * (28 * posts - s) > 9 * (28 * q - s * s)
"""
