WITH RECURSIVE ${event_views},
members AS (SELECT DISTINCT user_id, nullif(user_session, '') AS user_session FROM refined WHERE user_id > 0),
links AS (SELECT DISTINCT a.user_id AS here, b.user_id AS there FROM members a JOIN members b USING (user_session)),
reach AS (
    SELECT user_id, user_id AS here FROM members
    UNION
    SELECT user_id, there FROM reach JOIN links USING (here)
)
SELECT user_id, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
