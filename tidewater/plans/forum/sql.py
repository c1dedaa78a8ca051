"""DuckDB reference queries for the forum jobs."""

_CUTOFF = "TIMESTAMPTZ '2024-06-01 00:00:00+00'"
_INITIAL_WATERMARK = "TIMESTAMPTZ '1990-01-01 00:00:00+00'"
_ACTIVITY_KEY = "channel_name, date, hour, handle, threat_actor_id"


def _latest_messages_sql(condition: str = "true") -> str:
    return f"""(
        SELECT * FROM forum_posts WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY forumpostormessageid ORDER BY loaded_at DESC) = 1)"""


_ALL = _latest_messages_sql()
_EARLIER = _latest_messages_sql(f"loaded_at < {_CUTOFF}")


def _actor_activity_sql(messages: str) -> str:
    return f"""
    SELECT channel_name, posted_at::DATE AS date, hour(posted_at)::INTEGER AS hour, handle, threat_actor_id,
           count(*) AS message_count
    FROM {messages} LEFT JOIN forums USING (forumid) WHERE posted_at IS NOT NULL GROUP BY ALL"""


def _topic_activity_sql(messages: str) -> str:
    return f"""
    SELECT m.forumid AS channel_id, channel_name, channel_type, m.topic_id, topic_title, handle, threat_actor_id,
           coalesce(threat_actor_id = author, false) AS is_author,
           count(*) AS message_count, max(posted_at) AS last_posted_at
    FROM (
        SELECT *, first(threat_actor_id) OVER (PARTITION BY topic_id ORDER BY posted_at, forumpostormessageid) AS author
        FROM {messages} WHERE topic_id IS NOT NULL AND posted_at IS NOT NULL) m
    LEFT JOIN forums f ON f.forumid = m.forumid LEFT JOIN forum_topics t ON t.topic_id = m.topic_id GROUP BY ALL"""


def _index_key_queries(messages: str) -> dict[str, str]:
    return {
        "topic": "SELECT topic_id FROM forum_topics",
        "channel": "SELECT forumid FROM forums",
        "message": f"SELECT forumpostormessageid FROM {messages}",
        "actor_activity": f"SELECT {_ACTIVITY_KEY} FROM ({_actor_activity_sql(messages)})",
        "underground_activity": f"SELECT * EXCLUDE (message_count, last_posted_at) FROM ({_topic_activity_sql(messages)})",
        "contact_info": "SELECT DISTINCT threat_actor_id FROM actor_contacts WHERE threat_actor_id IS NOT NULL",
    }


def _export_run_sql(
    run_id: int, watermark: str, messages: str, previous_messages: str
) -> str:
    return " UNION ALL ".join(
        f"""SELECT {run_id} AS run_id, '{name}' AS index_name, {watermark} AS mark,
                   (SELECT count(*) FROM ({key_query})) AS exported,
                   (SELECT count(*) FROM (({key_query}) UNION ({_index_key_queries(previous_messages)[name]}))) AS stored"""
        for name, key_query in _index_key_queries(messages).items()
    )


FORUM_INDEX_REFRESH = _export_run_sql(1, _INITIAL_WATERMARK, _ALL, _ALL)

FORUM_INDEX_EXPORT = f"""
    {_export_run_sql(1, _INITIAL_WATERMARK, _EARLIER, _EARLIER)} UNION ALL {_export_run_sql(2, _CUTOFF, _ALL, _EARLIER)}"""

ACTOR_ACTIVITY = _actor_activity_sql(_ALL)

TOPIC_ACTIVITY = _topic_activity_sql(_ALL)

TOPIC_DOCUMENTS = f"""
    SELECT t.topic_id AS id, topic_title, t.forumid AS channel_id, channel_name,
           count(forumpostormessageid) AS message_count, count(DISTINCT threat_actor_id) AS actor_count,
           min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
    FROM forum_topics t LEFT JOIN forums f ON f.forumid = t.forumid LEFT JOIN {_ALL} m ON m.topic_id = t.topic_id
    GROUP BY ALL"""

CHANNEL_DOCUMENTS = f"""
    SELECT forumid AS id, channel_name, channel_type, coalesce(topics, 0) AS topic_count,
           count(forumpostormessageid) AS message_count, count(DISTINCT threat_actor_id) AS actor_count,
           max(posted_at) AS last_posted_at
    FROM forums LEFT JOIN (SELECT forumid, count(*) AS topics FROM forum_topics GROUP BY ALL) USING (forumid)
    LEFT JOIN {_ALL} USING (forumid) GROUP BY ALL"""

CONTACT_INFO_ROLLUP = """
    SELECT threat_actor_id AS id, list_sort(list_distinct(list(handle))) AS handles,
           list_sort(list_distinct(list(contact_value))) AS contacts,
           count(*) AS sighting_count, max(seen_at) AS last_seen_at
    FROM actor_contacts WHERE threat_actor_id IS NOT NULL GROUP BY ALL"""

EXACT_CHANNEL_ACTORS = """
    SELECT forumid, period, count(DISTINCT threat_actor_id) AS actors
    FROM (SELECT *, unnest([strftime(posted_at, '%Y-%m'), 'all']) AS period FROM forum_posts)
    WHERE forumid IS NOT NULL AND threat_actor_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL"""

ACTIVITY_VIEW_REFRESH = f"""
    SELECT *, CASE WHEN count_before = 0 THEN 'added' WHEN count_after = 0 THEN 'removed' ELSE 'changed' END
              AS change_kind
    FROM (
        SELECT {_ACTIVITY_KEY}, coalesce(max(message_count) FILTER (NOT refreshed), 0) AS count_before,
               coalesce(max(message_count) FILTER (refreshed), 0) AS count_after
        FROM (SELECT *, false AS refreshed FROM ({_actor_activity_sql(_EARLIER)})
              UNION ALL SELECT *, true FROM ({_actor_activity_sql(_ALL)}))
        GROUP BY ALL)
    WHERE count_before <> count_after"""

STREAM_HANDLE_ACTIVITY = (
    f"SELECT forumid, handle, count(*) AS message_count FROM {_ALL} GROUP BY ALL"
)

FORUM_POSTS_LOOKUP = "SELECT * FROM forum_posts WHERE forumid = 1"

MESSAGE_CONTENT_LOOKUP = f"""
    SELECT messageid, forumpostormessageid IS NOT NULL AS found,
           CASE WHEN found THEN coalesce(m.forumpostormessagecontent, '') END AS forumpostormessagecontent
    FROM (SELECT DISTINCT reply_to_id AS messageid FROM forum_posts WHERE reply_to_id IS NOT NULL)
    LEFT JOIN {_ALL} m ON forumpostormessageid = messageid"""

_JSON_COLUMNS = " || ',' || ".join(
    f"""'"{name}":{{' || string_agg('"' || n || '":' || coalesce(to_json({name}), 'null'), ',' ORDER BY n) || '}}'"""
    for name in ("sighting_id", "handle", "contact_type", "contact_value")
)

LOOKUP_ANSWERS_JSON = f"""
    SELECT threat_actor_id, count(*) AS row_count, '{{' || {_JSON_COLUMNS} || '}}' AS answer
    FROM (SELECT *, row_number() OVER (PARTITION BY threat_actor_id ORDER BY sighting_id) - 1 AS n FROM actor_contacts)
    WHERE threat_actor_id IS NOT NULL GROUP BY threat_actor_id"""

MESSAGE_INDEX_UPSERT = f"""
    SELECT forumpostormessageid AS id, forumid, topic_id, threat_actor_id, handle, posted_at, loaded_at,
           forumpostormessagecontent, load_count
    FROM {_ALL} JOIN (
        SELECT forumpostormessageid, count(DISTINCT date_trunc('month', loaded_at)) AS load_count
        FROM forum_posts GROUP BY ALL) USING (forumpostormessageid)"""

MESSAGE_INCREMENTAL_UNLOAD = (
    f"SELECT * FROM forum_posts WHERE loaded_at >= {_CUTOFF} - INTERVAL 600 SECOND"
)

CSV_STAGING_LOAD = """
    SELECT * REPLACE (nullif(handle, '') AS handle, nullif(forumpostormessagecontent, '') AS forumpostormessagecontent)
    FROM forum_posts"""

ACCOUNT_BULK_REGISTER = """
    WITH requests AS (
        SELECT sighting_id, CASE WHEN seen_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' THEN 1 ELSE 2 END AS load_no,
               handle AS username
        FROM actor_contacts),
    judged AS (
        SELECT *, CASE WHEN username IS NULL OR length(username) > 50 THEN 'invalid'
                       WHEN row_number() OVER (PARTITION BY username ORDER BY load_no, sighting_id) > 1 THEN 'duplicate'
                       ELSE 'created' END AS outcome
        FROM requests)
    SELECT *, CASE WHEN outcome = 'created' THEN row_number() OVER (PARTITION BY outcome ORDER BY load_no, sighting_id)
              END AS user_id
    FROM judged"""
