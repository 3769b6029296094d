"""DuckDB SQL stating what the change-stream and invite jobs return."""

from kinword.plans.graph_sql import _CANDIDATES, _EDGES, _MEMBERS, _PAIRS, _PIPELINE, _SCORES, _TOP, _USERS

FIRST_DELIVERIES = """SELECT event_id, r.user_id, r.friend_id, r.action, r.event_time, r.received_at AS first_received_at,
       deliveries::BIGINT AS deliveries
FROM (SELECT event_id, arg_min({'user_id': user_id, 'friend_id': friend_id, 'action': action,
                               'event_time': event_time, 'received_at': received_at}, received_at) AS r,
             count(*) AS deliveries
      FROM friendship_events GROUP BY event_id)"""

LATE_EVENTS = f"""SELECT event_id, user_id, friend_id, action, event_time, first_received_at,
       (epoch_us(first_received_at) - epoch_us(event_time)) / 1e6 AS lateness_seconds, deliveries
FROM ({FIRST_DELIVERIES})
WHERE (epoch_us(first_received_at) - epoch_us(event_time)) / 1e6 > 3600"""

HOURLY_ACTIVITY = f"""WITH e AS ({FIRST_DELIVERIES}),
k AS (SELECT *, lower(trim(action)) AS a, friend_id IS NOT NULL AND lower(trim(action)) IN ('add', 'remove') AS ok FROM e)
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour_start,
       count(*) FILTER (WHERE ok AND a = 'add')::BIGINT AS adds,
       count(*) FILTER (WHERE ok AND a = 'remove')::BIGINT AS removes,
       count(*) FILTER (WHERE NOT coalesce(ok, false))::BIGINT AS invalid,
       count(DISTINCT user_id)::BIGINT AS users
FROM k GROUP BY 1"""

_CURRENT = """valid AS (
  SELECT DISTINCT event_id, user_id, friend_id, event_time, lower(trim(action)) = 'remove' AS is_remove
  FROM friendship_events WHERE friend_id IS NOT NULL AND lower(trim(action)) IN ('add', 'remove')),
decided AS (
  SELECT user_id, friend_id, arg_max(is_remove, (event_time, event_id, is_remove)) AS is_remove
  FROM valid GROUP BY ALL),
base AS (SELECT DISTINCT user_id, unnest(friends) AS friend_id FROM friend_lists),
final_edges AS (
  SELECT user_id, friend_id FROM base b WHERE friend_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM decided d WHERE d.user_id = b.user_id AND d.friend_id = b.friend_id)
  UNION SELECT user_id, friend_id FROM decided WHERE NOT is_remove),
current_users AS (SELECT user_id FROM base WHERE friend_id IS NOT NULL UNION SELECT user_id FROM decided),
current_lists AS (
  SELECT u.user_id, coalesce(list(f.friend_id ORDER BY f.friend_id) FILTER (WHERE f.friend_id IS NOT NULL), []::BIGINT[]) AS friends
  FROM current_users u LEFT JOIN final_edges f USING (user_id) GROUP BY u.user_id)"""

CURRENT_FRIEND_LISTS = f"WITH {_CURRENT} SELECT user_id, friends FROM current_lists"

RECOMMENDATIONS_AFTER_CHANGES = f"""WITH {_CURRENT},
lists AS (SELECT row_number() OVER () AS rid, user_id AS owner, friends AS members FROM current_lists),
{_MEMBERS}, {_EDGES}, {_PAIRS}, {_SCORES}, {_CANDIDATES}, {_TOP}, {_USERS},
recs AS (
  SELECT u.user_id, coalesce(list(t.candidate_id ORDER BY t.rank) FILTER (WHERE t.candidate_id IS NOT NULL), []::BIGINT[]) AS recommendations
  FROM users u LEFT JOIN top_k t USING (user_id) GROUP BY u.user_id)
SELECT user_id, recommendations FROM recs"""

ACCEPTANCE_BY_RANK = """SELECT shown_rank, count(*)::BIGINT AS shown, count(accepted)::BIGINT AS answered,
       count(*) FILTER (WHERE accepted)::BIGINT AS accepted,
       CASE WHEN count(accepted) > 0 THEN (count(*) FILTER (WHERE accepted)) / count(accepted) END AS acceptance_rate
FROM invite_outcomes GROUP BY shown_rank"""

PRECISION_AT_10 = f"""WITH {_PIPELINE},
acc AS (SELECT DISTINCT user_id, candidate_id FROM invite_outcomes WHERE accepted),
per AS (SELECT a.user_id, count(*) AS accepted,
               count(*) FILTER (WHERE list_contains(coalesce(r.recommendations, []::BIGINT[]), a.candidate_id)) AS hits,
               coalesce(any_value(len(r.recommendations)), 0) AS recommended
        FROM acc a LEFT JOIN recs r USING (user_id) GROUP BY a.user_id)
SELECT user_id, accepted::BIGINT AS accepted, recommended::BIGINT AS recommended, hits::BIGINT AS hits,
       CASE WHEN recommended > 0 THEN hits / recommended END AS precision, hits / accepted AS recall
FROM per"""

ACCEPTANCE_BY_SHOWN_BEFORE = """WITH placed AS (
  SELECT accepted, (SELECT count(*) FROM invite_outcomes e WHERE e.user_id = i.user_id AND e.shown_at < i.shown_at) AS already_shown
  FROM invite_outcomes i)
SELECT already_shown::BIGINT AS already_shown, count(*)::BIGINT AS shown, count(accepted)::BIGINT AS answered,
       count(*) FILTER (WHERE accepted)::BIGINT AS accepted,
       CASE WHEN count(accepted) > 0 THEN (count(*) FILTER (WHERE accepted)) / count(accepted) END AS acceptance_rate
FROM placed GROUP BY ALL"""

_CHANGES = """changes AS (
  SELECT DISTINCT user_id, friend_id, event_id, event_time, lower(trim(action)) = 'remove' AS removed
  FROM friendship_events WHERE friend_id IS NOT NULL AND lower(trim(action)) IN ('add', 'remove')),
earlier AS (SELECT DISTINCT user_id, friend_id FROM (SELECT user_id, unnest(friends) AS friend_id FROM friend_lists_previous) WHERE friend_id IS NOT NULL)"""

INVITE_FEATURES_WHEN_SHOWN = f"""WITH {_CHANGES},
moments AS (SELECT DISTINCT shown_at AS moment FROM invite_outcomes),
pairs AS (SELECT user_id, friend_id FROM earlier UNION SELECT user_id, friend_id FROM changes),
asked AS (
  SELECT invite_id, shown_at AS moment, user_id, candidate_id FROM invite_outcomes),
last_change AS (
  SELECT a.moment, c.user_id, c.friend_id, arg_max(removed, (event_time, event_id, removed)) AS removed
  FROM moments a JOIN changes c ON c.event_time <= a.moment GROUP BY ALL),
listed AS (
  SELECT m.moment, p.user_id, p.friend_id FROM moments m CROSS JOIN pairs p
  LEFT JOIN last_change l ON l.moment = m.moment AND l.user_id = p.user_id AND l.friend_id = p.friend_id
  LEFT JOIN earlier e ON e.user_id = p.user_id AND e.friend_id = p.friend_id
  WHERE coalesce(NOT l.removed, e.user_id IS NOT NULL)),
sizes AS (SELECT moment, user_id, count(*) AS n FROM listed GROUP BY ALL),
mutual AS (
  SELECT a.invite_id, count(*) AS n FROM asked a
  JOIN listed x ON x.moment = a.moment AND x.friend_id = a.user_id
  JOIN listed y ON y.moment = a.moment AND y.friend_id = a.candidate_id AND y.user_id = x.user_id GROUP BY ALL)
SELECT i.invite_id, coalesce(u.n, 0)::BIGINT AS user_friends, coalesce(c.n, 0)::BIGINT AS candidate_friends,
       coalesce(m.n, 0)::BIGINT AS mutual_count, f.moment IS NOT NULL AS already_listed, b.moment IS NOT NULL AS listed_back, i.accepted
FROM invite_outcomes i
LEFT JOIN sizes u ON u.moment = i.shown_at AND u.user_id = i.user_id
LEFT JOIN sizes c ON c.moment = i.shown_at AND c.user_id = i.candidate_id
LEFT JOIN mutual m ON m.invite_id = i.invite_id
LEFT JOIN listed f ON f.moment = i.shown_at AND f.user_id = i.user_id AND f.friend_id = i.candidate_id
LEFT JOIN listed b ON b.moment = i.shown_at AND b.user_id = i.candidate_id AND b.friend_id = i.user_id"""

UNEXPLAINED_FRIENDSHIPS = f"""WITH {_CHANGES},
now_listed AS (SELECT DISTINCT user_id, friend_id FROM (SELECT user_id, unnest(friends) AS friend_id FROM friend_lists) WHERE friend_id IS NOT NULL),
was AS (SELECT user_id, max(updated_at) AS t FROM friend_lists_previous GROUP BY ALL),
now AS (SELECT user_id, max(updated_at) AS t FROM friend_lists GROUP BY ALL),
decided AS (
  SELECT c.user_id, c.friend_id, max({{'t': event_time, 'event_id': event_id, 'removed': removed}}) AS last
  FROM changes c JOIN now n USING (user_id) LEFT JOIN was w USING (user_id)
  WHERE (w.t IS NULL OR event_time > w.t) AND event_time <= n.t GROUP BY ALL),
pairs AS (SELECT user_id, friend_id FROM earlier UNION SELECT user_id, friend_id FROM now_listed UNION SELECT user_id, friend_id FROM decided),
judged AS (
  SELECT p.user_id, p.friend_id, e.user_id IS NOT NULL AS listed_before, l.user_id IS NOT NULL AS listed_now, d.last
  FROM pairs p SEMI JOIN now USING (user_id)
  LEFT JOIN earlier e USING (user_id, friend_id) LEFT JOIN now_listed l USING (user_id, friend_id) LEFT JOIN decided d USING (user_id, friend_id))
SELECT user_id, friend_id, listed_before, listed_now, last.event_id AS event_id
FROM judged WHERE coalesce(NOT last.removed, listed_before) <> listed_now"""

FRIENDSHIPS_AFTER_INVITES = """WITH matched AS (
  SELECT invite_id, min({'t': event_time, 'event_id': event_id}) AS f
  FROM invite_outcomes i JOIN friendship_events e
    ON e.user_id = i.user_id AND e.friend_id = i.candidate_id AND lower(trim(action)) = 'add'
   AND event_time BETWEEN shown_at AND shown_at + INTERVAL 7 DAYS
  GROUP BY ALL)
SELECT invite_id, user_id, candidate_id, shown_at, f.event_id AS event_id, f.t AS befriended_at
FROM invite_outcomes LEFT JOIN matched USING (invite_id) WHERE accepted"""
