"""Reference SQL (DuckDB dialect) for the video jobs, used by the tests as an oracle."""

_UNESCAPE_PAIRS = [
    ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "''"), ("&#39;", "''"), ("&#x27;", "''"),
    ("&#34;", '"'), ("&#60;", "<"), ("&#62;", ">"), ("&nbsp;", "\u00a0"), ("&#160;", "\u00a0"),
    ("&ensp;", "\u2002"), ("&emsp;", "\u2003"), ("&thinsp;", "\u2009"), ("&#38;", "&"), ("&amp;", "&"),
]


def _unescape(expr: str) -> str:
    for entity, char in _UNESCAPE_PAIRS:
        expr = f"replace({expr}, '{entity}', '{char}')"
    return expr


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\s\\p{{Z}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{85}}]+$', '', 'g')"


def _visible(expr: str) -> str:
    return _trim(_unescape(f"regexp_replace({expr}, '<[^>]*>', '', 'g')"))


def _stamp(expr: str) -> str:
    """UTC instant of '<Mon d, yyyy, h:mm:ss AM> <GMT|BST>' or ISO text ending in Z."""
    text = f"trim(replace({expr}, '\u202f', ' '))"
    wall = f"regexp_extract({text}, '^(.*?)\\s*(Z|GMT|UTC|BST)?$', 1)"
    zone = f"regexp_extract({text}, '^(.*?)\\s*(Z|GMT|UTC|BST)?$', 2)"
    parsed = (f"coalesce(try_strptime({wall}, '%b %d, %Y, %I:%M:%S %p'), try_strptime({wall}, '%Y-%m-%dT%H:%M:%S'),"
              f" try_strptime({wall}, '%Y-%m-%dT%H:%M:%S.%f'))")
    return (f"date_trunc('second', ({parsed} - CASE WHEN {zone} = 'BST' THEN INTERVAL 1 HOUR"
            f" ELSE INTERVAL 0 HOUR END))")


def _defang(expr: str) -> str:
    inner = f"regexp_replace({expr}, '(https?)://', '\\1[://]', 'g')"
    return f"nullif(CASE WHEN starts_with({inner}, '=') THEN '''' || {inner} ELSE {inner} END, '')"


_ENTRY = ('(?s)<div class="content-cell mdl-cell mdl-cell--6-col mdl-typography--body-1">(.*?)</div>')
_LINK = '(?s)<a\\s+href="([^"]*)"[^>]*>(.*?)</a>'

_HISTORY = f"""
cells AS (
  SELECT person_id, doc_id, unnest(regexp_extract_all(html, '{_ENTRY}', 1)) AS entry FROM watch_history
),
numbered AS (SELECT row_number() OVER () AS entry_no, * FROM cells),
links AS (
  SELECT entry_no, unnest(regexp_extract_all(entry, '{_LINK}', 1)) AS url,
         unnest(regexp_extract_all(entry, '{_LINK}', 2)) AS text,
         unnest(generate_series(1, len(regexp_extract_all(entry, '{_LINK}', 1)))) AS pos
  FROM numbered
),
picked AS (
  SELECT entry_no,
         arg_max({_unescape('url')}, pos) FILTER (WHERE strpos({_unescape('url')}, '/channel/') > 0) AS channel_url,
         arg_max(text, pos) FILTER (WHERE strpos({_unescape('url')}, '/channel/') > 0) AS channel_text,
         arg_max({_unescape('url')}, pos) FILTER (WHERE strpos({_unescape('url')}, '/channel/') = 0) AS content_url,
         arg_max(text, pos) FILTER (WHERE strpos({_unescape('url')}, '/channel/') = 0) AS content_text
  FROM links GROUP BY entry_no
),
parsed AS (
  SELECT n.entry_no, n.person_id, n.doc_id, 'HTML' AS source,
         nullif(regexp_extract({_visible("split_part(n.entry, '<a', 1)")}, '^(Liked|Disliked|Subscribed|Voted|Saved)', 1),
                '') AS activity_type,
         {_stamp(_unescape("list_filter(string_split_regex(n.entry, '<[^>]*>'), lambda x: trim(x) <> '')[-1]"))}
           AS published_at,
         nullif(regexp_extract(p.content_url, '(?:v=|list=|/post/)([^&]*)', 1), '') AS content_id,
         nullif(CASE WHEN starts_with({_visible('p.content_text')}, 'http') THEN '' ELSE {_visible('p.content_text')} END,
                '') AS content_title,
         p.content_url,
         nullif(regexp_extract(p.channel_url, 'channel/([^&]*)', 1), '') AS channel_id,
         nullif(CASE WHEN starts_with({_visible('p.channel_text')}, 'http') THEN '' ELSE {_visible('p.channel_text')} END,
                '') AS channel_title,
         p.channel_url
  FROM numbered n LEFT JOIN picked p USING (entry_no)
),
history AS (SELECT * EXCLUDE (entry_no) FROM parsed WHERE activity_type IS NOT NULL)"""

_LIKES = f"""
likes AS (
  SELECT DISTINCT person_id, page, position, 'API' AS source, 'Liked' AS activity_type,
         {_stamp('snippet.publishedAt')} AS published_at,
         snippet.resourceId.videoId AS content_id, nullif(snippet.title, '') AS content_title,
         {_defang('snippet.description')} AS content_desc,
         'https://www.vidtube.example/watch?v=' || snippet.resourceId.videoId AS content_url,
         coalesce(snippet.thumbnails.maxres.url, snippet.thumbnails.standard.url, snippet.thumbnails.high.url,
                  snippet.thumbnails.medium.url, snippet.thumbnails."default".url) AS content_thumbnail,
         snippet.videoOwnerChannelId AS channel_id, snippet.videoOwnerChannelTitle AS channel_title,
         'https://www.vidtube.example/channel/' || snippet.videoOwnerChannelId AS channel_url,
         kind, etag, id AS item_id, snippet AS raw_snippet, contentDetails, status
  FROM video_likes
)"""

_SUBS = f"""
subs AS (
  SELECT DISTINCT person_id, page, position, 'API' AS source, 'Subscribed' AS activity_type,
         {_stamp('snippet.publishedAt')} AS published_at,
         snippet.resourceId.channelId AS channel_id, nullif(snippet.title, '') AS channel_title,
         {_defang('snippet.description')} AS channel_desc,
         'https://www.vidtube.example/channel/' || snippet.resourceId.channelId AS channel_url,
         coalesce(snippet.thumbnails.high.url, snippet.thumbnails.medium.url, snippet.thumbnails."default".url)
           AS channel_thumbnail,
         kind, etag, id AS item_id, snippet AS raw_snippet, contentDetails
  FROM video_subscriptions
)"""

WATCH_HISTORY_CLEAN_SQL = f"WITH {_HISTORY.strip()}\nSELECT * FROM history"

WATCH_HISTORY_TYPE_COUNTS_SQL = f"""WITH {_HISTORY.strip()}
SELECT person_id, {_visible("split_part(entry, '<a', 1)")} AS lead, count(*) AS n_entries
FROM numbered GROUP BY ALL"""

VIDEO_LIKES_CLEAN_SQL = f"""WITH {_LIKES.strip()}
SELECT person_id, source, activity_type, published_at, content_id, content_title, content_desc, content_url,
       content_thumbnail, channel_id, channel_title, channel_url FROM likes"""

VIDEO_SUBSCRIPTIONS_CLEAN_SQL = f"""WITH {_SUBS.strip()}
SELECT person_id, source, activity_type, published_at, channel_id, channel_title, channel_desc, channel_url,
       channel_thumbnail FROM subs"""

_OVERRIDE = """
first_like AS (
  SELECT person_id, content_id, (array_agg(content_title ORDER BY page, position))[1] AS like_title
  FROM likes WHERE content_id IS NOT NULL GROUP BY ALL
),
overridden AS (
  SELECT h.* REPLACE (CASE WHEN h.activity_type = 'Liked' AND f.content_id IS NOT NULL THEN f.like_title
                           ELSE h.content_title END AS content_title)
  FROM history h LEFT JOIN first_like f ON h.person_id = f.person_id AND h.content_id = f.content_id
)"""

VIDEO_LIKE_TITLE_OVERRIDE_SQL = f"""WITH {_HISTORY.strip()}, {_LIKES.strip()}, {_OVERRIDE.strip()}
SELECT person_id, doc_id, activity_type, published_at, content_id, content_title FROM overridden"""

_ENRICH = """
last_desc AS (
  SELECT person_id, content_id, (array_agg(content_desc ORDER BY page DESC, position DESC))[1] AS content_desc
  FROM likes WHERE content_id IS NOT NULL GROUP BY ALL
),
last_chan AS (
  SELECT person_id, channel_title,
         (array_agg(channel_desc ORDER BY page DESC, position DESC))[1] AS channel_desc,
         (array_agg(channel_thumbnail ORDER BY page DESC, position DESC))[1] AS channel_thumbnail
  FROM subs WHERE channel_title IS NOT NULL GROUP BY ALL
)"""

VIDEO_LOOKUP_ENRICH_SQL = f"""WITH {_HISTORY.strip()}, {_LIKES.strip()}, {_SUBS.strip()}, {_ENRICH.strip()}
SELECT h.person_id, h.doc_id, h.activity_type, h.published_at, h.content_id, h.channel_title, d.content_desc,
       c.channel_desc, c.channel_thumbnail
FROM history h
LEFT JOIN last_desc d ON h.person_id = d.person_id AND h.content_id = d.content_id
LEFT JOIN last_chan c ON h.person_id = c.person_id AND h.channel_title = c.channel_title"""

_BACKFILL = """
base AS (SELECT DISTINCT person_id, published_at FROM history WHERE published_at IS NOT NULL),
added_likes AS (
  SELECT * FROM likes l WHERE NOT EXISTS (
    SELECT 1 FROM base b WHERE b.person_id = l.person_id AND b.published_at = l.published_at)
),
seen AS (SELECT * FROM base UNION SELECT person_id, published_at FROM added_likes),
added_subs AS (
  SELECT * FROM subs s WHERE NOT EXISTS (
    SELECT 1 FROM seen b WHERE b.person_id = s.person_id AND b.published_at = s.published_at)
)"""

VIDEO_BACKFILL_SQL = f"""WITH {_HISTORY.strip()}, {_LIKES.strip()}, {_SUBS.strip()}, {_BACKFILL.strip()}
SELECT person_id, source, activity_type, published_at, content_id, channel_id FROM added_likes
UNION ALL
SELECT person_id, source, activity_type, published_at, NULL AS content_id, channel_id FROM added_subs"""

_TIMELINE = f"""{_HISTORY.strip()}, {_LIKES.strip()}, {_SUBS.strip()}, {_OVERRIDE.strip()}, {_ENRICH.strip()},
{_BACKFILL.strip()},
rows AS (
  SELECT o.person_id, o.source, o.activity_type, o.published_at, o.content_id, o.content_title, d.content_desc,
         o.content_url, NULL::VARCHAR AS content_thumbnail, o.channel_id, o.channel_title, c.channel_desc,
         o.channel_url, c.channel_thumbnail
  FROM overridden o
  LEFT JOIN last_desc d ON o.person_id = d.person_id AND o.content_id = d.content_id
  LEFT JOIN last_chan c ON o.person_id = c.person_id AND o.channel_title = c.channel_title
  UNION ALL
  SELECT person_id, source, activity_type, published_at, content_id, content_title, content_desc, content_url,
         content_thumbnail, channel_id, channel_title, NULL, channel_url, NULL FROM added_likes
  UNION ALL
  SELECT person_id, source, activity_type, published_at, NULL, NULL, NULL, NULL, NULL, channel_id, channel_title,
         channel_desc, channel_url, channel_thumbnail FROM added_subs
),
keyed AS (
  SELECT *, activity_type || strftime(published_at, '%Y-%m-%dT%H:%M:%SZ') || coalesce(content_id, '')
            || coalesce(channel_id, '') AS id
  FROM rows
),
timeline AS (SELECT DISTINCT ON (person_id, id) * FROM keyed)"""

VIDEO_TIMELINE_SQL = f"""WITH {_TIMELINE}
SELECT person_id, id FROM timeline"""

VIDEO_CHANNEL_ACTIVITY_SQL = f"""WITH {_TIMELINE}
SELECT person_id, channel_id, count(*) FILTER (WHERE activity_type = 'Liked') AS likes,
       count(*) FILTER (WHERE activity_type = 'Disliked') AS dislikes,
       count(*) FILTER (WHERE activity_type = 'Saved') AS saves,
       min(published_at) FILTER (WHERE activity_type = 'Subscribed') AS first_subscribed
FROM timeline WHERE channel_id IS NOT NULL GROUP BY ALL"""

VIDEO_WATCH_COUNTS_SQL = f"""WITH {_HISTORY.strip()},
watched AS (
  SELECT p.*, {_visible("split_part(n.entry, '<a', 1)")} AS lead
  FROM parsed p JOIN numbered n ON p.person_id = n.person_id AND p.doc_id = n.doc_id
       AND p.entry_no = n.entry_no
)
SELECT person_id, channel_id, date_trunc('month', published_at)::DATE AS month, count(*) AS watched
FROM watched WHERE lead = 'Watched' GROUP BY ALL"""
