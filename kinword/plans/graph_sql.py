"""DuckDB SQL stating what the friend-graph jobs return (over views
``friend_lists``, ``adjacency_lines``, ``lookup_requests``)."""

# One row per friend-list row with its distinct non-NULL members.
_LISTS = """lists AS (
  SELECT row_number() OVER () AS rid, user_id AS owner,
         list_distinct(list_filter(coalesce(friends, []::BIGINT[]), lambda x: x IS NOT NULL)) AS members
  FROM friend_lists)"""

_MEMBERS = "mem AS (SELECT rid, owner, unnest(members) AS m FROM lists)"
_EDGES = "edges AS (SELECT DISTINCT owner AS user_id, m AS friend_id FROM mem)"
_PAIRS = """pairs AS (
  SELECT a.m AS user_id, b.m AS candidate_id, a.owner AS via_id
  FROM mem a JOIN mem b ON a.rid = b.rid AND a.m <> b.m)"""
_SCORES = "scores AS (SELECT user_id, candidate_id, count(*)::BIGINT AS mutual_count FROM pairs GROUP BY ALL)"
_CANDIDATES = """candidates AS (
  SELECT * FROM scores s WHERE NOT EXISTS (
    SELECT 1 FROM edges e WHERE e.user_id = s.user_id AND e.friend_id = s.candidate_id))"""
_TOP = """top_k AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate_id)::BIGINT AS rank
                 FROM candidates) WHERE rank <= 10)"""
_USERS = """users AS (
  SELECT owner AS user_id FROM lists WHERE len(members) >= 1
  UNION SELECT unnest(members) FROM lists WHERE len(members) >= 2)"""
_RECS = """recs AS (
  SELECT u.user_id, coalesce(list(t.candidate_id ORDER BY t.rank) FILTER (WHERE t.candidate_id IS NOT NULL), []::BIGINT[]) AS recommendations
  FROM users u LEFT JOIN top_k t USING (user_id) GROUP BY u.user_id)"""

_PIPELINE = ", ".join([_LISTS, _MEMBERS, _EDGES, _PAIRS, _SCORES, _CANDIDATES, _TOP, _USERS, _RECS])

DIRECTED_EDGES = f"WITH {_LISTS}, {_MEMBERS}, {_EDGES} SELECT user_id, friend_id FROM edges"
LIST_PAIRS = f"WITH {_LISTS}, {_MEMBERS}, {_PAIRS} SELECT user_id, candidate_id, via_id FROM pairs"
SHARED_LIST_COUNTS = f"WITH {_LISTS}, {_MEMBERS}, {_PAIRS}, {_SCORES} SELECT * FROM scores"
NON_FRIEND_CANDIDATES = f"WITH {_LISTS}, {_MEMBERS}, {_EDGES}, {_PAIRS}, {_SCORES}, {_CANDIDATES} SELECT * FROM candidates"
TOP_10_CANDIDATES = f"""WITH {_LISTS}, {_MEMBERS}, {_EDGES}, {_PAIRS}, {_SCORES}, {_CANDIDATES}, {_TOP}
SELECT user_id, candidate_id, mutual_count, rank FROM top_k"""
TYPED_RECOMMENDATIONS = f"WITH {_PIPELINE} SELECT user_id, recommendations FROM recs"

FIXED_USER_LOOKUP = f"""WITH {_PIPELINE}
SELECT user_id, recommendations FROM recs
WHERE user_id IN (924, 8941, 8942, 9019, 9020, 9021, 9022, 9990, 9992, 9993)"""

REQUEST_ANSWERS = f"""WITH {_PIPELINE}
SELECT r.request_id, r.user_id, recs.recommendations FROM lookup_requests r JOIN recs USING (user_id)"""

STREAMED_REQUEST_ANSWERS = f"""WITH {_PIPELINE}
SELECT r.request_id, r.user_id, recs.user_id IS NOT NULL AS found, recs.recommendations
FROM lookup_requests r LEFT JOIN recs USING (user_id) WHERE r.user_id IS NOT NULL"""

RECOMMENDATION_TEXT_LINES = f"""WITH {_PIPELINE}
SELECT row_number() OVER (ORDER BY user_id)::BIGINT AS position,
       user_id::VARCHAR || chr(9) || array_to_string(recommendations, ',') AS line
FROM recs"""

ADJACENCY_TEXT_LINES = """SELECT user_id::VARCHAR || chr(9) ||
       coalesce(array_to_string(list_filter(friends, lambda x: x IS NOT NULL), ','), '') AS line
FROM friend_lists"""

# Legacy scoring: every entry x pairs with each entry after x's first position, both ways.
LEGACY_RECOMMENDATIONS = """WITH lists AS (
  SELECT row_number() OVER () AS rid, user_id AS owner,
         list_filter(coalesce(friends, []::BIGINT[]), lambda x: x IS NOT NULL) AS members
  FROM friend_lists),
entries AS (SELECT rid, owner, members, unnest(members) AS x FROM lists),
later AS (
  SELECT owner, x, unnest(members[list_position(members, x) + 1:]) AS y FROM entries),
pairs AS (SELECT x AS user_id, y AS candidate_id FROM later UNION ALL SELECT y, x FROM later),
edges AS (SELECT DISTINCT owner AS user_id, unnest(members) AS friend_id FROM lists),
scores AS (SELECT user_id, candidate_id, count(*) AS mutual_count FROM pairs GROUP BY ALL),
candidates AS (SELECT * FROM scores s WHERE NOT EXISTS (
  SELECT 1 FROM edges e WHERE e.user_id = s.user_id AND e.friend_id = s.candidate_id)),
top_k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual_count DESC, candidate_id) AS rank
                         FROM candidates) WHERE rank <= 10),
users AS (SELECT owner AS user_id FROM lists WHERE len(members) >= 1
          UNION SELECT unnest(members) FROM lists WHERE len(members) >= 2)
SELECT u.user_id, coalesce(list(t.candidate_id ORDER BY t.rank) FILTER (WHERE t.candidate_id IS NOT NULL), []::BIGINT[]) AS recommendations
FROM users u LEFT JOIN top_k t USING (user_id) GROUP BY u.user_id"""

# Parsing of adjacency text: fields split at tabs (trailing empty fields dropped), IDs checked.
_PARSED = r"""parsed AS (
  SELECT shard, line_no, line,
         CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS fields
  FROM adjacency_lines),
pieces AS (
  SELECT *, coalesce(fields[1], '') AS ufield,
         CASE WHEN len(fields) = 2 THEN
              CASE WHEN regexp_replace(fields[2], ',+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(fields[2], ',+$', ''), ',') END
              ELSE []::VARCHAR[] END AS fpieces
  FROM parsed),
checked AS (
  SELECT *,
    CASE WHEN NOT (regexp_full_match(ufield, '[+-]?[0-9]+') AND TRY_CAST(ufield AS BIGINT) IS NOT NULL) THEN 'bad_user_id'
         WHEN NOT list_bool_and(list_transform(fpieces, lambda p: regexp_full_match(p, '[+-]?[0-9]+') AND TRY_CAST(p AS BIGINT) IS NOT NULL))
              AND len(fpieces) > 0 THEN 'bad_friend_id'
    END AS reason
  FROM pieces)"""

MALFORMED_ADJACENCY_LINES = f"WITH {_PARSED} SELECT shard, line_no, line, reason FROM checked WHERE reason IS NOT NULL"

VALID_ADJACENCY_ROWS = f"""WITH {_PARSED}
SELECT shard, line_no, CAST(ufield AS BIGINT) AS user_id, list_transform(fpieces, lambda p: CAST(p AS BIGINT)) AS friends
FROM checked WHERE reason IS NULL"""

QUARANTINED_RECOMMENDATIONS = f"""WITH {_PARSED},
friend_lists AS (SELECT CAST(ufield AS BIGINT) AS user_id, list_transform(fpieces, lambda p: CAST(p AS BIGINT)) AS friends
                 FROM checked WHERE reason IS NULL),
{_PIPELINE}
SELECT user_id, recommendations FROM recs"""

CLEAN_ADJACENCY_ROWS = VALID_ADJACENCY_ROWS.replace("FROM adjacency_lines", "FROM adjacency_lines_clean")

RECOMMENDATIONS_FROM_TEXT = QUARANTINED_RECOMMENDATIONS.replace("FROM adjacency_lines", "FROM adjacency_lines_clean")

LINES_PER_SHARD = f"""WITH {_PARSED}
SELECT shard, count(*) AS lines, count(*) FILTER (reason IS NULL) AS valid_lines,
       count(*) FILTER (line = 'user_id' || chr(9) || 'friends') AS header_lines,
       count(*) FILTER (reason = 'bad_user_id' AND line <> 'user_id' || chr(9) || 'friends') AS bad_user_id_lines,
       count(*) FILTER (reason = 'bad_friend_id') AS bad_friend_id_lines
FROM checked GROUP BY shard"""

MERGED_LISTS = """WITH ids AS (SELECT user_id, unnest(friends) AS f FROM friend_lists)
SELECT l.user_id,
       coalesce((SELECT list(DISTINCT f ORDER BY f) FROM ids WHERE ids.user_id = l.user_id AND f IS NOT NULL), []::BIGINT[]) AS friends,
       count(*)::BIGINT AS rows, max(updated_at) AS last_updated_at
FROM friend_lists l GROUP BY l.user_id"""

_DEGREES = """degrees AS (
  SELECT u.user_id,
         (SELECT count(*) FROM edges e WHERE e.user_id = u.user_id)::BIGINT AS out_degree,
         (SELECT count(*) FROM edges e WHERE e.friend_id = u.user_id)::BIGINT AS in_degree,
         (SELECT count(*) FROM edges e WHERE e.user_id = u.user_id AND EXISTS (
             SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id))::BIGINT AS mutual_degree,
         (SELECT count(*) FROM friend_lists f WHERE f.user_id = u.user_id)::BIGINT AS rows
  FROM (SELECT user_id FROM friend_lists UNION SELECT friend_id FROM edges) u)"""

USER_DEGREES = f"WITH {_LISTS}, {_MEMBERS}, {_EDGES}, {_DEGREES} SELECT * FROM degrees"

DEGREE_HISTOGRAM = f"""WITH {_LISTS}, {_MEMBERS}, {_EDGES}, {_DEGREES}
SELECT 'out' AS kind, out_degree AS degree, count(*)::BIGINT AS users FROM degrees GROUP BY 2
UNION ALL SELECT 'in', in_degree, count(*)::BIGINT FROM degrees GROUP BY 2"""

TOP_100_LISTED_USERS = f"""WITH {_LISTS}, {_MEMBERS}, {_EDGES}, {_DEGREES}
SELECT * FROM (SELECT row_number() OVER (ORDER BY in_degree DESC, user_id)::BIGINT AS rank, user_id, in_degree, out_degree
               FROM degrees) WHERE rank <= 100"""

ONE_WAY_EDGES = f"""WITH {_LISTS}, {_MEMBERS}, {_EDGES}
SELECT e.user_id, e.friend_id, EXISTS (SELECT 1 FROM friend_lists f WHERE f.user_id = e.friend_id) AS friend_has_list
FROM edges e WHERE e.user_id <> e.friend_id
  AND NOT EXISTS (SELECT 1 FROM edges r WHERE r.user_id = e.friend_id AND r.friend_id = e.user_id)"""

TWO_HOP_COUNTS = f"""WITH {_LISTS}, {_MEMBERS}, {_EDGES},
reach AS (SELECT DISTINCT a.user_id, b.friend_id AS c FROM edges a JOIN edges b ON a.friend_id = b.user_id
          WHERE b.friend_id <> a.user_id),
fof AS (SELECT user_id, count(*) AS n FROM reach r
        WHERE NOT EXISTS (SELECT 1 FROM edges e WHERE e.user_id = r.user_id AND e.friend_id = r.c) GROUP BY user_id)
SELECT o.user_id,
       (SELECT count(*) FROM edges e WHERE e.user_id = o.user_id)::BIGINT AS friends,
       coalesce(fof.n, 0)::BIGINT AS friends_of_friends
FROM (SELECT DISTINCT user_id FROM friend_lists) o LEFT JOIN fof USING (user_id)"""

TOP_CANDIDATE_JACCARD = f"""WITH {_LISTS}, {_MEMBERS}, {_EDGES}, {_PAIRS}, {_SCORES}, {_CANDIDATES}, {_TOP},
deg AS (SELECT user_id, count(*) AS d FROM edges GROUP BY user_id),
common AS (SELECT t.user_id, t.candidate_id, count(*) AS c
           FROM top_k t JOIN edges a ON a.user_id = t.user_id JOIN edges b ON b.user_id = t.candidate_id AND b.friend_id = a.friend_id
           GROUP BY ALL)
SELECT t.user_id, t.candidate_id, t.rank, coalesce(c.c, 0)::BIGINT AS common,
       CASE WHEN coalesce(du.d, 0) + coalesce(dc.d, 0) - coalesce(c.c, 0) > 0
            THEN coalesce(c.c, 0) / (coalesce(du.d, 0) + coalesce(dc.d, 0) - coalesce(c.c, 0)) END AS jaccard
FROM top_k t LEFT JOIN common c USING (user_id, candidate_id)
LEFT JOIN deg du ON du.user_id = t.user_id LEFT JOIN deg dc ON dc.user_id = t.candidate_id"""

EXPLAINED_TOP_CANDIDATES = f"""WITH {_LISTS}, {_MEMBERS}, {_EDGES}, {_PAIRS}, {_SCORES}, {_CANDIDATES}, {_TOP},
vias AS (SELECT DISTINCT user_id, candidate_id, via_id FROM pairs)
SELECT t.user_id, t.candidate_id, t.rank, t.mutual_count,
       (SELECT list(via_id ORDER BY via_id)[1:3] FROM vias v WHERE v.user_id = t.user_id AND v.candidate_id = t.candidate_id) AS via_ids
FROM top_k t"""

_UNDIRECTED = """und AS (SELECT DISTINCT u, v FROM (SELECT user_id AS u, friend_id AS v FROM edges
                                            UNION ALL SELECT friend_id, user_id FROM edges) WHERE u <> v)"""

TRIANGLES_PER_USER = f"""WITH {_LISTS}, {_MEMBERS}, {_EDGES}, {_UNDIRECTED},
deg AS (SELECT u, count(*) AS d FROM und GROUP BY u),
tri AS (SELECT a.u, count(*) AS t FROM und a JOIN und b ON a.u = b.u AND a.v < b.v
        JOIN und c ON c.u = a.v AND c.v = b.v GROUP BY a.u)
SELECT deg.u AS user_id, deg.d::BIGINT AS degree, coalesce(tri.t, 0)::BIGINT AS triangles,
       CASE WHEN deg.d >= 2 THEN 2.0 * coalesce(tri.t, 0) / (deg.d * (deg.d - 1)) END AS clustering
FROM deg LEFT JOIN tri USING (u)"""

UNDIRECTED_COMMON_NEIGHBOUR_RECOMMENDATIONS = f"""WITH {_LISTS}, {_MEMBERS}, {_EDGES}, {_UNDIRECTED},
common AS (SELECT a.v AS user_id, b.v AS candidate_id, count(*) AS mutual FROM und a JOIN und b ON a.u = b.u AND a.v <> b.v GROUP BY ALL),
cand AS (SELECT * FROM common c WHERE NOT EXISTS (SELECT 1 FROM und e WHERE e.u = c.user_id AND e.v = c.candidate_id)),
top_k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual DESC, candidate_id) AS rank FROM cand)
          WHERE rank <= 10)
SELECT v.u AS user_id,
       coalesce(list(t.candidate_id ORDER BY t.rank) FILTER (WHERE t.candidate_id IS NOT NULL), []::BIGINT[]) AS recommendations,
       coalesce(max(t.mutual) FILTER (WHERE t.rank = 1), 0)::BIGINT AS top_mutual
FROM (SELECT DISTINCT u FROM und) v LEFT JOIN top_k t ON t.user_id = v.u GROUP BY v.u"""
