"""DuckDB SQL stating what the corpus jobs return (over a view ``corpus_lines``).

Used by the tests as an independent statement of each result.
"""

# Whitespace tokens of every row (NULL lines give none).
_TOKENS = r"""tokens AS (
  SELECT input_name, line_no, line, written_at, regexp_extract_all(line, '[^ \t\n\r\f]+') AS t
  FROM corpus_lines WHERE line IS NOT NULL)"""

_SPACE_TOKENS = r"""space_tokens AS (
  SELECT input_name, line_no,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM corpus_lines WHERE line IS NOT NULL)"""

_WORDS = "words AS (SELECT input_name, unnest(t) AS word FROM tokens)"
_PER_INPUT = "per_input AS (SELECT input_name, word, count(*)::BIGINT AS count FROM words GROUP BY ALL)"
_COUNTS = "counts AS (SELECT word, count(*)::BIGINT AS count FROM words GROUP BY word)"

WHITESPACE_TOKENS = f"""WITH {_TOKENS}
SELECT input_name, line_no, generate_subscripts(t, 1)::BIGINT AS position, unnest(t) AS word FROM tokens"""

SPACE_TOKENS = f"""WITH {_SPACE_TOKENS}
SELECT input_name, line_no, generate_subscripts(t, 1)::BIGINT AS position, unnest(t) AS word FROM space_tokens"""

WORD_FREQUENCIES = f"WITH {_TOKENS}, {_WORDS}, {_COUNTS} SELECT word, count FROM counts"

SPACE_WORD_FREQUENCIES = f"""WITH {_SPACE_TOKENS}
SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(t) AS word FROM space_tokens) GROUP BY word"""

WORD_FREQUENCIES_PER_INPUT = f"WITH {_TOKENS}, {_WORDS}, {_PER_INPUT} SELECT input_name, word, count FROM per_input"

SORTED_COUNT_LINES = f"""WITH {_TOKENS}, {_WORDS}, {_COUNTS}
SELECT row_number() OVER (ORDER BY word)::BIGINT AS position, word || chr(9) || count::VARCHAR AS line FROM counts"""

COUNT_TUPLE_RECORDS = f"""WITH {_SPACE_TOKENS}
SELECT '(' || word || ',' || count::VARCHAR || ')' AS record
FROM (SELECT word, count(*)::BIGINT AS count FROM (SELECT unnest(t) AS word FROM space_tokens) GROUP BY word)"""

TOP_100_WORDS = f"""WITH {_TOKENS}, {_WORDS}, {_COUNTS}
SELECT * FROM (SELECT row_number() OVER (ORDER BY count DESC, word)::BIGINT AS rank, word, count FROM counts)
WHERE rank <= 100"""

TOP_10_WORDS_PER_INPUT = f"""WITH {_TOKENS}, {_WORDS}, {_PER_INPUT}
SELECT * FROM (SELECT input_name,
  row_number() OVER (PARTITION BY input_name ORDER BY count DESC, word)::BIGINT AS rank, word, count FROM per_input)
WHERE rank <= 10"""

DOCUMENT_FREQUENCY = f"""WITH {_TOKENS}, {_WORDS}
SELECT word, count(DISTINCT input_name)::BIGINT AS inputs, count(*)::BIGINT AS count FROM words GROUP BY word"""

TFIDF = f"""WITH {_TOKENS}, {_WORDS}, {_PER_INPUT},
totals AS (SELECT input_name, sum(count) AS tokens FROM per_input GROUP BY input_name),
df AS (SELECT word, count(*) AS df FROM per_input GROUP BY word),
n AS (SELECT count(*) AS n FROM totals)
SELECT p.input_name, p.word, p.count,
       p.count / t.tokens AS tf, ln(n.n / df.df) AS idf, p.count / t.tokens * ln(n.n / df.df) AS tfidf
FROM per_input p JOIN totals t USING (input_name) JOIN df USING (word), n"""

DEDUPLICATED_WORD_FREQUENCIES = r"""WITH lines AS (SELECT DISTINCT input_name, line_no, line FROM corpus_lines WHERE line IS NOT NULL)
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM lines) GROUP BY word"""

BIGRAM_FREQUENCIES = f"""WITH {_TOKENS},
pairs AS (SELECT unnest(list_transform(range(1, len(t)), lambda i: {{'first': t[i], 'second': t[i + 1]}})) AS p FROM tokens)
SELECT p.first AS first, p.second AS second, count(*)::BIGINT AS count FROM pairs GROUP BY ALL"""

INVERTED_INDEX = f"""WITH {_TOKENS}, {_WORDS}, {_PER_INPUT}
SELECT word, list({{'input_name': input_name, 'count': count}} ORDER BY input_name) AS postings,
       sum(count)::BIGINT AS total
FROM per_input GROUP BY word"""

INPUT_PROFILES = r"""WITH rows AS (
  SELECT input_name, line_no, line, written_at,
         CASE WHEN line IS NULL THEN 0 ELSE len(regexp_extract_all(line, '[^ \t\n\r\f]+')) END AS ntok
  FROM corpus_lines),
vocab AS (
  SELECT input_name, count(DISTINCT word)::BIGINT AS distinct_words
  FROM (SELECT input_name, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines WHERE line IS NOT NULL)
  GROUP BY input_name)
SELECT r.input_name,
       count(*)::BIGINT AS lines,
       count(DISTINCT line_no)::BIGINT AS distinct_lines,
       count(*) FILTER (WHERE line IS NULL)::BIGINT AS null_lines,
       count(*) FILTER (WHERE line IS NOT NULL AND ntok = 0)::BIGINT AS blank_lines,
       sum(ntok)::BIGINT AS tokens,
       coalesce(any_value(v.distinct_words), 0)::BIGINT AS distinct_words,
       coalesce(sum(length(line)), 0)::BIGINT AS chars,
       coalesce(max(length(line)), 0)::BIGINT AS max_line_chars,
       min(written_at) AS first_written_at,
       max(written_at) AS last_written_at
FROM rows r LEFT JOIN vocab v USING (input_name)
GROUP BY r.input_name"""

REPEATED_LINES = r"""SELECT line, count(DISTINCT input_name)::BIGINT AS inputs, count(*)::BIGINT AS occurrences
FROM corpus_lines WHERE line IS NOT NULL AND regexp_matches(line, '[^ \t\n\r\f]')
GROUP BY line HAVING count(DISTINCT input_name) >= 2"""

HOURLY_WORD_FREQUENCIES = r"""SELECT date_trunc('hour', timezone('UTC', written_at)) AS window_start, word, count(*)::BIGINT AS count
FROM (SELECT written_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word
      FROM corpus_lines WHERE line IS NOT NULL AND written_at IS NOT NULL)
GROUP BY ALL"""

DAILY_UPSERTED_WORD_FREQUENCIES = r"""SELECT word, count(*)::BIGINT AS count, max(CAST(timezone('UTC', written_at) AS DATE)) AS last_batch
FROM (SELECT written_at, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines WHERE line IS NOT NULL)
GROUP BY word"""

WEEKLY_TRENDS = f"""WITH {_TOKENS},
latest AS (SELECT max(written_at) AS t FROM corpus_lines),
dated AS (
  SELECT unnest(t) AS word, written_at > (SELECT t FROM latest) - INTERVAL 7 DAYS AS later
  FROM tokens WHERE written_at > (SELECT t FROM latest) - INTERVAL 14 DAYS),
totals AS (SELECT count(*) FILTER (WHERE NOT later) AS e, count(*) FILTER (WHERE later) AS l FROM dated),
shares AS (
  SELECT word, count(*) FILTER (WHERE NOT later) AS a, count(*) FILTER (WHERE later) AS b FROM dated GROUP BY word),
changes AS (
  SELECT *, b::HUGEINT * e - a::HUGEINT * l AS change FROM shares, totals WHERE e > 0 AND l > 0),
ranked AS (
  SELECT *, CASE WHEN change > 0 THEN 'rise' ELSE 'fall' END AS direction,
         row_number() OVER (PARTITION BY change > 0 ORDER BY abs(change) DESC, word) AS rank
  FROM changes WHERE change <> 0)
SELECT direction, rank::BIGINT AS rank, word, a::BIGINT AS earlier_count, b::BIGINT AS later_count, a / e AS earlier_share, b / l AS later_share
FROM ranked WHERE rank <= 100"""
