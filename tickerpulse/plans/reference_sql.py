"""Reference SQL (DuckDB dialect) for queries whose result SQL states exactly.

Each statement reads the landed tables as views under their own names (``posts``,
``price_bars``, ``run_requests``, ``watchlist``, ``lexicon``, ``lemmas``,
``word_lists``). Tests run them on small tables and compare with the Spark queries.
Run clocks default, as in the Spark queries, to the end of the last landing day.
"""

from __future__ import annotations

# Each post's most recent pull (copies of a pull are identical).
LATEST_POSTS = """
SELECT * FROM posts
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC) = 1
"""

SELF_POSTS = "SELECT * FROM posts WHERE is_self"

NOT_PINNED_POSTS = "SELECT * FROM posts WHERE NOT coalesce(stickied, false)"

# Posts created within 30 days before the latest daily run (end of the last landing day).
POSTS_LAST_MONTH = """
WITH clock AS (
  SELECT (floor(epoch_us(max(retrieved_utc)) / 86400000000) + 1) * 86400 AS as_of_s FROM posts)
SELECT p.* FROM posts p, clock
WHERE p.created_utc > clock.as_of_s - 2592000 AND p.created_utc <= clock.as_of_s
"""

FLATTENED_POSTS = """
SELECT id AS post_id, created_utc, title, selftext AS text, ups AS upvote, downs AS downvote,
       num_comments AS comments, subreddit.display_name AS subreddit, permalink, author.name AS author_name
FROM posts
"""

TYPED_POSTS = """
SELECT id AS post_id, make_timestamp(CAST(trunc(created_utc * 1000000) AS BIGINT)) AS created_utc, title,
       selftext AS text, CAST(ups AS INTEGER) AS upvote, CAST(downs AS INTEGER) AS downvote,
       CAST(num_comments AS INTEGER) AS comments, subreddit.display_name AS subreddit, permalink,
       author.name AS author_name
FROM posts
"""

CREATION_TIMES = """
SELECT DISTINCT id, created_utc, make_timestamp(CAST(trunc(created_utc * 1000000) AS BIGINT)) AS created_ts,
       CAST(make_timestamp(CAST(trunc(created_utc * 1000000) AS BIGINT)) AS DATE) AS post_date
FROM posts
"""

COLLAPSED_BODIES = f"""
SELECT id AS post_id, regexp_replace(selftext, '\\n+', ' ', 'g') AS text_cleaned FROM ({LATEST_POSTS})
"""

# Ticker tokens of current posts matched against distinct watchlist tickers.
MENTIONS = f"""
WITH latest AS ({LATEST_POSTS}),
tickers AS (SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL),
toks AS (
  SELECT id, 1 AS in_title, unnest(regexp_extract_all(upper(title), '[\\p{{L}}\\p{{N}}]+(?:\\.[\\p{{L}}\\p{{N}}]+)*')) AS tok
  FROM latest
  UNION ALL
  SELECT id, 0 AS in_title, unnest(regexp_extract_all(upper(selftext), '[\\p{{L}}\\p{{N}}]+(?:\\.[\\p{{L}}\\p{{N}}]+)*')) AS tok
  FROM latest WHERE selftext IS NOT NULL)
SELECT toks.id AS post_id, tickers.ticker AS stock,
       CAST(sum(in_title) AS BIGINT) AS title_mentions, CAST(sum(1 - in_title) AS BIGINT) AS body_mentions
FROM toks JOIN tickers ON toks.tok = upper(tickers.ticker)
GROUP BY 1, 2
"""

STRIPPED_TITLES = f"""
SELECT m.post_id, m.stock, replace(l.title, m.stock, '') AS title_cleaned
FROM ({MENTIONS}) m JOIN ({LATEST_POSTS}) l ON l.id = m.post_id
"""

DAILY_MENTIONS = f"""
SELECT m.stock AS ticker,
       CAST(make_timestamp(CAST(trunc(l.created_utc * 1000000) AS BIGINT)) AS DATE) AS post_date,
       count(*) AS posts, count(*) FILTER (WHERE m.title_mentions > 0) AS title_posts
FROM ({MENTIONS}) m JOIN ({LATEST_POSTS}) l ON l.id = m.post_id
GROUP BY 1, 2
"""

LEXICON_TABLE = """
SELECT lower(token) AS token, avg(valence) AS valence, count(*) AS n_rows
FROM lexicon WHERE token IS NOT NULL GROUP BY 1
"""

PULL_REPORT = """
WITH d AS (SELECT DISTINCT * FROM posts),
per AS (
  SELECT id, count(*) AS n_rows, count(DISTINCT retrieved_utc) AS n_pulls,
         min(retrieved_utc) AS first_retrieved, max(retrieved_utc) AS last_retrieved,
         arg_min(ups, retrieved_utc) AS ups_first, arg_max(ups, retrieved_utc) AS ups_last
  FROM posts GROUP BY id),
ver AS (
  SELECT id, count(*) AS n_distinct,
         count(DISTINCT row(title, selftext, author, stickied)) > 1 AS changed
  FROM d GROUP BY id)
SELECT per.id, per.n_rows, per.n_rows - ver.n_distinct AS n_copies, per.n_pulls, per.first_retrieved,
       per.last_retrieved, per.ups_first, per.ups_last, ver.changed
FROM per JOIN ver USING (id)
"""

LATE_POSTS = """
WITH per AS (SELECT id, min(retrieved_utc) AS first_retrieved, min(created_utc) AS created FROM posts GROUP BY id)
SELECT id, make_timestamp(CAST(trunc(created * 1000000) AS BIGINT)) AS created_ts, first_retrieved,
       (CAST(epoch_us(first_retrieved) AS DOUBLE) / 1000000.0 - created) / 86400.0 AS lag_days
FROM per
WHERE CAST(epoch_us(first_retrieved) AS DOUBLE) / 1000000.0 - created >= 30 * 86400.0
"""

TYPED_BARS = """
SELECT payload_id, fetched_utc, CAST(bar_date AS DATE) AS trade_date,
       CAST(trim(open) AS DOUBLE) AS open, CAST(trim(high) AS DOUBLE) AS high, CAST(trim(low) AS DOUBLE) AS low,
       CAST(trim(close) AS DOUBLE) AS close, CAST(trim(adjusted_close) AS DOUBLE) AS adj_close,
       CAST(CAST(trim(volume) AS DOUBLE) AS BIGINT) AS volume, CAST(trim(dividend_amount) AS DOUBLE) AS divident_amt,
       CAST(trim(split_coefficient) AS DOUBLE) AS split_coef, symbol AS ticker
FROM (SELECT DISTINCT * FROM price_bars)
"""

WATCHLIST_BARS = f"""
SELECT * FROM ({TYPED_BARS}) b
WHERE b.ticker IN (SELECT ticker FROM watchlist WHERE ticker IS NOT NULL)
"""

TICKERS_WITHOUT_BARS = """
SELECT DISTINCT ticker FROM watchlist
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT symbol FROM price_bars)
"""

REFRESHED_PRICES = f"""
WITH latest AS (
  SELECT symbol, arg_max(payload_id, (fetched_utc, payload_id)) AS payload_id
  FROM price_bars WHERE symbol IN (SELECT ticker FROM watchlist WHERE ticker IS NOT NULL)
  GROUP BY symbol)
SELECT trade_date, open, high, low, close, adj_close, volume, divident_amt, split_coef, ticker
FROM ({TYPED_BARS}) b JOIN latest l ON b.ticker = l.symbol AND b.payload_id = l.payload_id
"""

PRICE_COVERAGE = f"""
SELECT ticker, count(*) AS n_rows, strftime(min(trade_date), '%Y-%m-%d') AS start_date,
       strftime(max(trade_date), '%Y-%m-%d') AS end_date
FROM ({REFRESHED_PRICES}) GROUP BY ticker
"""

DAILY_RETURNS = f"""
SELECT ticker, trade_date, prev_date,
       CASE WHEN prev_close = 0 THEN NULL ELSE adj_close / prev_close - 1 END AS ret
FROM (SELECT ticker, trade_date, adj_close,
             lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_date,
             lag(adj_close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev_close
      FROM ({REFRESHED_PRICES}))
WHERE prev_date IS NOT NULL
"""

MERGED_PRICES = f"""
SELECT trade_date, open, high, low, close, adj_close, volume, divident_amt, split_coef, ticker, fetched_utc, payload_id
FROM ({TYPED_BARS})
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_utc DESC, payload_id DESC) = 1
"""

CORPORATE_ACTIONS = f"""
SELECT ticker, trade_date, split_coef, divident_amt FROM ({MERGED_PRICES})
WHERE split_coef <> 1 OR divident_amt > 0
"""

STALE_TICKERS = """
WITH clock AS (SELECT CAST(max(fetched_utc) AT TIME ZONE 'UTC' AS DATE) AS d FROM price_bars),
last AS (SELECT symbol, max(CAST(bar_date AS DATE)) AS last_date FROM price_bars GROUP BY symbol),
t AS (SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL)
SELECT t.ticker, last.last_date, CAST(clock.d - last.last_date AS INTEGER) AS age_days
FROM t LEFT JOIN last ON last.symbol = t.ticker, clock
WHERE last.last_date IS NULL OR clock.d - last.last_date > 7
"""

REQUEST_CHECKS = """
WITH j AS (
  SELECT run_id, conf,
         coalesce(json_valid(conf), false)
           AND json_type(CASE WHEN json_valid(conf) THEN conf END) = 'OBJECT' AS is_obj
  FROM run_requests),
f AS (
  SELECT run_id, conf, is_obj,
         json_type(obj, '$.ticker') AS t_type, json_extract_string(obj, '$.ticker') AS ticker,
         json_type(obj, '$.limit') AS l_type, json_extract_string(obj, '$.limit') AS limit_text,
         json_type(obj, '$.sort_method') AS s_type, json_extract_string(obj, '$.sort_method') AS sort_method,
         json_type(obj, '$.time_range') AS r_type, json_extract_string(obj, '$.time_range') AS time_range
  FROM (SELECT *, CASE WHEN is_obj THEN conf END AS obj FROM j)),
r AS (
  SELECT *, CASE
    WHEN conf IS NULL THEN 'no_conf'
    WHEN NOT is_obj THEN 'bad_json'
    WHEN t_type IS DISTINCT FROM 'VARCHAR' OR length(trim(ticker)) = 0 THEN 'no_ticker'
    WHEN l_type NOT IN ('UBIGINT', 'BIGINT') OR l_type IS NULL OR TRY_CAST(limit_text AS BIGINT) < 1 THEN 'bad_limit'
    WHEN s_type IS NOT NULL AND (s_type <> 'VARCHAR' OR sort_method NOT IN ('new', 'top', 'comments', 'hot', 'relevance'))
      THEN 'bad_sort_method'
    WHEN r_type IS NOT NULL AND (r_type <> 'VARCHAR' OR time_range NOT IN ('hour', 'day', 'week', 'month', 'year', 'all'))
      THEN 'bad_time_range'
  END AS reason FROM f)
SELECT run_id, reason IS NULL AS valid, reason,
       CASE WHEN reason IS NULL THEN ticker END AS ticker,
       CASE WHEN reason IS NULL THEN CAST(limit_text AS BIGINT) END AS "limit",
       CASE WHEN reason IS NULL THEN coalesce(sort_method, 'new') END AS sort_method,
       CASE WHEN reason IS NULL THEN coalesce(time_range, 'all') END AS time_range
FROM r
"""

RUN_ID_TIMES = """
WITH m AS (
  SELECT run_id, requested_utc,
         regexp_extract(run_id, '^manual__(\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{1,6}(?:[+-]\\d{2}:\\d{2}|Z))$', 1) AS t
  FROM run_requests),
p AS (SELECT run_id, requested_utc, try_strptime(t, '%Y-%m-%dT%H:%M:%S.%f%z') AS ts FROM m WHERE t <> '')
SELECT run_id, make_timestamp(epoch_us(ts)) AS run_time, epoch_us(ts) = epoch_us(requested_utc) AS matches_request
FROM p WHERE ts IS NOT NULL
"""

# The end of the last landing day, as epoch seconds (the default run clock).
_CLOCK = "(SELECT CAST((floor(epoch_us(max(retrieved_utc)) / 86400000000) + 1) * 86400000000 AS BIGINT) AS us FROM posts)"

_LATEST_AT_CLOCK = f"""
SELECT p.* FROM posts p, {_CLOCK} c WHERE epoch_us(p.retrieved_utc) <= c.us
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY p.retrieved_utc DESC) = 1
"""

_SELF_MENTIONS_AT_CLOCK = f"""
WITH latest AS ({_LATEST_AT_CLOCK}),
tickers AS (SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL),
toks AS (
  SELECT id, unnest(regexp_extract_all(upper(coalesce(title, '') || ' ' || coalesce(selftext, '')),
                                       '[\\p{{L}}\\p{{N}}]+(?:\\.[\\p{{L}}\\p{{N}}]+)*')) AS tok
  FROM latest WHERE is_self)
SELECT DISTINCT toks.id, tickers.ticker AS stock FROM toks JOIN tickers ON toks.tok = upper(tickers.ticker)
"""

# Newest 100 self posts per watchlist ticker at the latest daily run, pinned kept.
NEWEST_PER_TICKER = f"""
WITH latest AS ({_LATEST_AT_CLOCK}),
ranked AS (
  SELECT m.stock, m.id AS post_id, l.created_utc,
         row_number() OVER (PARTITION BY m.stock ORDER BY l.created_utc DESC, m.id) AS rank
  FROM ({_SELF_MENTIONS_AT_CLOCK}) m JOIN latest l ON l.id = m.id)
SELECT stock, post_id, make_timestamp(CAST(trunc(created_utc * 1000000) AS BIGINT)) AS created_utc,
       CAST(rank AS INTEGER) AS rank
FROM ranked WHERE rank <= 100
"""

# The newest 100 current posts of the whole table.
NEWEST_POSTS = f"""
SELECT id, created_utc AS sort_key, CAST(row_number() OVER (ORDER BY created_utc DESC, id) AS INTEGER) AS rank
FROM ({LATEST_POSTS})
QUALIFY rank <= 100
"""

# The latest daily run's staged rows.
STAGED_ROWS = f"""
WITH latest AS ({_LATEST_AT_CLOCK}),
ranked AS (
  SELECT m.stock, l.*,
         row_number() OVER (PARTITION BY m.stock ORDER BY l.created_utc DESC, m.id) AS rank
  FROM ({_SELF_MENTIONS_AT_CLOCK}) m JOIN latest l ON l.id = m.id)
SELECT id AS post_id, make_timestamp(CAST(trunc(created_utc * 1000000) AS BIGINT)) AS created_utc, title,
       selftext AS text, CAST(ups AS INTEGER) AS upvote, CAST(downs AS INTEGER) AS downvote,
       CAST(num_comments AS INTEGER) AS comments, subreddit.display_name AS subreddit, permalink,
       author.name AS author_name, stock, make_timestamp((SELECT us FROM {_CLOCK})) AS saved_dt_utc,
       replace(title, stock, '') AS title_cleaned, regexp_replace(selftext, '\\n+', ' ', 'g') AS text_cleaned
FROM ranked WHERE rank <= 100 AND NOT coalesce(stickied, false)
"""

STAGED_COUNTS = f"""
WITH staged AS ({STAGED_ROWS}),
tickers AS (SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL)
SELECT t.ticker, CAST(count(s.post_id) AS BIGINT) AS n_rows FROM tickers t LEFT JOIN staged s ON s.stock = t.ticker
GROUP BY t.ticker
UNION ALL
SELECT NULL AS ticker, CAST(count(*) AS BIGINT) AS n_rows FROM staged
"""

# Word tokens of current titles and bodies, numbered from 1.
WORD_TOKENS = f"""
WITH latest AS ({LATEST_POSTS}),
f AS (
  SELECT id AS post_id, 'title' AS field, regexp_extract_all(title, '[\\p{{L}}\\p{{N}}]+') AS toks FROM latest
  UNION ALL
  SELECT id AS post_id, 'text' AS field, regexp_extract_all(selftext, '[\\p{{L}}\\p{{N}}]+') AS toks FROM latest)
SELECT post_id, field, CAST(pos AS INTEGER) AS pos, toks[pos] AS token
FROM (SELECT post_id, field, toks, unnest(range(1, len(toks) + 1)) AS pos FROM f WHERE len(toks) > 0)
"""

KEPT_TOKENS = f"""
SELECT t.* FROM ({WORD_TOKENS}) t
WHERE regexp_full_match(t.token, '\\p{{L}}+')
  AND lower(t.token) NOT IN (SELECT lower(word) FROM word_lists WHERE list = 'stop' AND word IS NOT NULL)
"""

TOKEN_TERMS = f"""
WITH lem AS (SELECT lower(token) AS token, min(lemma) AS lemma FROM lemmas GROUP BY 1)
SELECT k.post_id, k.field, k.pos, k.token,
       CASE WHEN lem.lemma IS NOT NULL AND lem.lemma <> k.token AND lem.lemma <> '-PRON-' THEN lem.lemma
            ELSE lower(k.token) END AS term
FROM ({KEPT_TOKENS}) k LEFT JOIN lem ON lem.token = lower(k.token)
"""

NORMALISED_TEXT = f"""
WITH latest AS ({LATEST_POSTS}),
terms AS (SELECT post_id, field, string_agg(term, ' ' ORDER BY pos) AS cleaned
          FROM ({TOKEN_TERMS}) GROUP BY 1, 2)
SELECT l.id AS post_id, coalesce(t.cleaned, '') AS title_cleaned,
       CASE WHEN l.selftext IS NULL THEN NULL ELSE coalesce(b.cleaned, '') END AS text_cleaned
FROM latest l
LEFT JOIN terms t ON t.post_id = l.id AND t.field = 'title'
LEFT JOIN terms b ON b.post_id = l.id AND b.field = 'text'
"""

COVERAGE = f"""
WITH tickers AS (SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL),
p AS (SELECT ticker, sum(posts) AS posts, min(post_date) AS first_mention, max(post_date) AS last_mention
      FROM ({DAILY_MENTIONS}) GROUP BY ticker),
r AS (SELECT ticker, count(*) AS price_days, max(trade_date) AS last_trade_date
      FROM ({REFRESHED_PRICES}) GROUP BY ticker)
SELECT t.ticker, CAST(coalesce(p.posts, 0) AS BIGINT) AS posts, p.first_mention, p.last_mention,
       CAST(coalesce(r.price_days, 0) AS BIGINT) AS price_days, r.last_trade_date
FROM tickers t LEFT JOIN p USING (ticker) LEFT JOIN r USING (ticker)
"""

# Rule-based sentiment of each distinct title, as in operators/sentiment.py: white-space tokens
# with outer ASCII punctuation stripped, lexicon valences, capitals, three preceding tokens
# (boosters and negators), contrast after 'but', and '!'/'?' emphasis.
TITLE_SCORES = """
WITH lex AS (SELECT lower(token) AS word, avg(valence) AS valence FROM lexicon WHERE token IS NOT NULL GROUP BY 1),
boost AS (SELECT lower(word) AS word, avg(weight) AS boost FROM word_lists
          WHERE list = 'booster' AND word IS NOT NULL AND weight IS NOT NULL GROUP BY 1),
neg AS (SELECT DISTINCT lower(word) AS word FROM word_lists WHERE list = 'negator' AND word IS NOT NULL),
titles AS (SELECT DISTINCT title FROM posts WHERE title IS NOT NULL),
split AS (
  SELECT title, list_filter(list_transform(string_split_regex(title, '[\\s\\x{0B}\\x{85}\\p{Z}]+'),
           lambda t: CASE WHEN length(regexp_replace(t, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')) >= 2
                     THEN regexp_replace(t, '^[[:punct:]]+|[[:punct:]]+$', '', 'g') ELSE t END),
           lambda t: length(t) > 1) AS toks
  FROM titles),
tok AS (
  SELECT title, pos, toks[pos] AS token FROM (
    SELECT title, toks, unnest(range(1, len(toks) + 1)) AS pos FROM split WHERE len(toks) > 0)),
attr AS (
  SELECT tok.title, tok.pos, lex.valence, boost.boost,
         (neg.word IS NOT NULL OR contains(lower(tok.token), 'n''t')) AS negator,
         (upper(tok.token) = tok.token AND lower(tok.token) <> tok.token) AS caps,
         lower(tok.token) = 'but' AS is_but
  FROM tok LEFT JOIN lex ON lex.word = lower(tok.token) LEFT JOIN boost ON boost.word = lower(tok.token)
  LEFT JOIN neg ON neg.word = lower(tok.token)),
per_title AS (
  SELECT title, bool_or(caps) AND bool_or(NOT caps) AS cap_diff,
         coalesce(min(pos) FILTER (WHERE is_but), 0) AS but_pos
  FROM attr GROUP BY title),
ctx AS (
  SELECT a.title, a.pos, coalesce(a.valence, 0.0) AS v0, pt.cap_diff, pt.but_pos, a.caps,
         p1.valence IS NULL AND p1.pos IS NOT NULL AS ok1, p1.boost AS b1, p1.caps AS c1, p1.negator AS n1,
         p2.valence IS NULL AND p2.pos IS NOT NULL AS ok2, p2.boost AS b2, p2.caps AS c2, p2.negator AS n2,
         p3.valence IS NULL AND p3.pos IS NOT NULL AS ok3, p3.boost AS b3, p3.caps AS c3, p3.negator AS n3
  FROM attr a JOIN per_title pt USING (title)
  LEFT JOIN attr p1 ON p1.title = a.title AND p1.pos = a.pos - 1
  LEFT JOIN attr p2 ON p2.title = a.title AND p2.pos = a.pos - 2
  LEFT JOIN attr p3 ON p3.title = a.title AND p3.pos = a.pos - 3),
s1 AS (
  SELECT *, v0 + CASE WHEN caps AND cap_diff THEN sign(v0) * 0.733 ELSE 0.0 END AS v1 FROM ctx),
s2 AS (
  SELECT *, CASE WHEN ok1 THEN
      (CASE WHEN n1 THEN (v1 + CASE WHEN b1 IS NOT NULL THEN sign(v1) *
          (CASE WHEN c1 AND cap_diff THEN abs(b1) + 0.733 ELSE b1 END) * 1.0 ELSE 0.0 END) * -0.74
       ELSE v1 + CASE WHEN b1 IS NOT NULL THEN sign(v1) *
          (CASE WHEN c1 AND cap_diff THEN abs(b1) + 0.733 ELSE b1 END) * 1.0 ELSE 0.0 END END)
    ELSE v1 END AS w1 FROM s1),
s3 AS (
  SELECT *, CASE WHEN ok2 THEN
      (CASE WHEN n2 THEN (w1 + CASE WHEN b2 IS NOT NULL THEN sign(w1) *
          (CASE WHEN c2 AND cap_diff THEN abs(b2) + 0.733 ELSE b2 END) * 0.95 ELSE 0.0 END) * -0.74
       ELSE w1 + CASE WHEN b2 IS NOT NULL THEN sign(w1) *
          (CASE WHEN c2 AND cap_diff THEN abs(b2) + 0.733 ELSE b2 END) * 0.95 ELSE 0.0 END END)
    ELSE w1 END AS w2 FROM s2),
s4 AS (
  SELECT *, CASE WHEN ok3 THEN
      (CASE WHEN n3 THEN (w2 + CASE WHEN b3 IS NOT NULL THEN sign(w2) *
          (CASE WHEN c3 AND cap_diff THEN abs(b3) + 0.733 ELSE b3 END) * 0.9 ELSE 0.0 END) * -0.74
       ELSE w2 + CASE WHEN b3 IS NOT NULL THEN sign(w2) *
          (CASE WHEN c3 AND cap_diff THEN abs(b3) + 0.733 ELSE b3 END) * 0.9 ELSE 0.0 END END)
    ELSE w2 END AS w3 FROM s3),
vals AS (
  SELECT title, pos, CASE WHEN v0 = 0 THEN 0.0
                          WHEN but_pos > 0 AND pos < but_pos THEN w3 * 0.5
                          WHEN but_pos > 0 AND pos > but_pos THEN w3 * 1.5
                          ELSE w3 END AS v
  FROM s4),
agg AS (
  SELECT title, list(v ORDER BY pos) AS vs FROM vals GROUP BY title),
sums AS (
  SELECT title,
         list_reduce(vs, lambda a, x: a + x) AS tv,
         list_reduce(list_transform(vs, lambda x: CASE WHEN x > 0 THEN x + 1.0 ELSE 0.0 END), lambda a, x: a + x) AS p,
         list_reduce(list_transform(vs, lambda x: CASE WHEN x < 0 THEN 1.0 - x ELSE 0.0 END), lambda a, x: a + x) AS q,
         CAST(len(list_filter(vs, lambda x: x = 0)) AS DOUBLE) AS z
  FROM agg),
em AS (
  SELECT t.title, s.tv, s.p, s.q, s.z,
         0.292 * CAST(least(length(t.title) - length(replace(t.title, '!', '')), 4) AS DOUBLE)
         + CASE WHEN length(t.title) - length(replace(t.title, '?', '')) BETWEEN 2 AND 3
                THEN 0.18 * CAST(length(t.title) - length(replace(t.title, '?', '')) AS DOUBLE)
                WHEN length(t.title) - length(replace(t.title, '?', '')) > 3 THEN 0.96 ELSE 0.0 END AS e
  FROM titles t LEFT JOIN sums s USING (title)),
fin AS (
  SELECT title, tv IS NULL AS empty, z,
         CASE WHEN tv > 0 THEN tv + e WHEN tv < 0 THEN tv - e ELSE tv END AS s,
         p + CASE WHEN p > q THEN e ELSE 0.0 END AS p2,
         q + CASE WHEN q > p THEN e ELSE 0.0 END AS q2
  FROM em),
r AS (
  SELECT title, empty, z, p2, q2, s / sqrt(s * s + 15.0) AS c, p2 + q2 + z AS total FROM fin)
SELECT title,
       CASE WHEN empty THEN 0.0 ELSE sign(q2 / total) * floor(abs(q2 / total) * 1000.0 + 0.5) / 1000.0 + 0.0 END AS neg,
       CASE WHEN empty THEN 0.0 ELSE sign(z / total) * floor(abs(z / total) * 1000.0 + 0.5) / 1000.0 + 0.0 END AS neut,
       CASE WHEN empty THEN 0.0 ELSE sign(p2 / total) * floor(abs(p2 / total) * 1000.0 + 0.5) / 1000.0 + 0.0 END AS pos,
       CASE WHEN empty THEN 0.0 ELSE sign(c) * floor(abs(c) * 10000.0 + 0.5) / 10000.0 + 0.0 END AS compound
FROM r
"""

# Ticker-by-day sentiment over every distinct, self, unpinned pulled row, once per watchlist
# ticker it names; means of four-decimal scores are exact (summed as integers of 1e-4).
DAILY_ALL_PULLS = f"""
WITH rows AS (SELECT DISTINCT * FROM posts WHERE is_self AND NOT coalesce(stickied, false)),
tickers AS (SELECT DISTINCT ticker FROM watchlist WHERE ticker IS NOT NULL),
toks AS (
  SELECT id, retrieved_utc,
         unnest(regexp_extract_all(upper(coalesce(title, '') || ' ' || coalesce(selftext, '')),
                                   '[\\p{{L}}\\p{{N}}]+(?:\\.[\\p{{L}}\\p{{N}}]+)*')) AS tok
  FROM rows),
m AS (SELECT DISTINCT toks.id, toks.retrieved_utc, tickers.ticker
      FROM toks JOIN tickers ON toks.tok = upper(tickers.ticker)),
scores AS ({TITLE_SCORES}),
hist AS (
  SELECT m.ticker, r.id,
         CAST(make_timestamp(CAST(trunc(r.created_utc * 1000000) AS BIGINT)) AS DATE) AS post_date,
         r.ups, r.downs, r.num_comments, s.neg, s.pos, s.compound
  FROM rows r JOIN m ON m.id = r.id AND m.retrieved_utc = r.retrieved_utc
  LEFT JOIN scores s ON s.title = r.title)
SELECT ticker, post_date, count(DISTINCT id) AS posts, CAST(sum(ups) AS BIGINT) AS upvotes,
       CAST(sum(downs) AS BIGINT) AS downvotes, CAST(sum(num_comments) AS BIGINT) AS comments,
       CAST(sum(CAST(round(neg * 10000.0) AS BIGINT)) AS DOUBLE) / (10000.0 * count(neg)) AS negative,
       CAST(sum(CAST(round(pos * 10000.0) AS BIGINT)) AS DOUBLE) / (10000.0 * count(pos)) AS positive,
       CAST(sum(CAST(round(compound * 10000.0) AS BIGINT)) AS DOUBLE) / (10000.0 * count(compound)) AS compound
FROM hist GROUP BY 1, 2
"""

# The latest daily run's staged rows with cleaned text normalised and the raw title scored.
SCORED_RUN = f"""
WITH staged AS ({STAGED_ROWS}),
f AS (
  SELECT post_id, stock, 'title' AS field, regexp_extract_all(title_cleaned, '[\\p{{L}}\\p{{N}}]+') AS toks FROM staged
  UNION ALL
  SELECT post_id, stock, 'text' AS field, regexp_extract_all(text_cleaned, '[\\p{{L}}\\p{{N}}]+') AS toks FROM staged),
t AS (SELECT post_id, stock, field, pos, toks[pos] AS token
      FROM (SELECT *, unnest(range(1, len(toks) + 1)) AS pos FROM f WHERE len(toks) > 0)),
lem AS (SELECT lower(token) AS token, min(lemma) AS lemma FROM lemmas GROUP BY 1),
terms AS (
  SELECT t.post_id, t.stock, t.field, t.pos,
         CASE WHEN lem.lemma IS NOT NULL AND lem.lemma <> t.token AND lem.lemma <> '-PRON-' THEN lem.lemma
              ELSE lower(t.token) END AS term
  FROM t LEFT JOIN lem ON lem.token = lower(t.token)
  WHERE regexp_full_match(t.token, '\\p{{L}}+')
    AND lower(t.token) NOT IN (SELECT lower(word) FROM word_lists WHERE list = 'stop' AND word IS NOT NULL)),
joined AS (SELECT post_id, stock, field, string_agg(term, ' ' ORDER BY pos) AS cleaned FROM terms GROUP BY 1, 2, 3),
scores AS ({TITLE_SCORES})
SELECT s.post_id, s.created_utc, s.title, s.text, s.upvote, s.downvote, s.comments, s.subreddit, s.permalink,
       s.author_name, s.stock, s.saved_dt_utc,
       CASE WHEN s.title_cleaned IS NULL THEN NULL ELSE coalesce(jt.cleaned, '') END AS title_cleaned,
       CASE WHEN s.text_cleaned IS NULL THEN NULL ELSE coalesce(jb.cleaned, '') END AS text_cleaned,
       sc.neg, sc.neut, sc.pos, sc.compound
FROM staged s
LEFT JOIN joined jt ON jt.post_id = s.post_id AND jt.stock = s.stock AND jt.field = 'title'
LEFT JOIN joined jb ON jb.post_id = s.post_id AND jb.stock = s.stock AND jb.field = 'text'
LEFT JOIN scores sc ON sc.title = s.title
"""
