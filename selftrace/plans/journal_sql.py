"""Reference SQL (DuckDB dialect) for the journal jobs, used by the tests as an oracle."""

_ENTRIES = r"""
kept AS (
  SELECT * FROM journal_entries
  WHERE (full_date IS NOT NULL)::INT + (date IS NOT NULL)::INT + (weekday IS NOT NULL)::INT
      + (time IS NOT NULL)::INT + (mood IS NOT NULL)::INT + (activities IS NOT NULL)::INT
      + (note_title IS NOT NULL)::INT + (note IS NOT NULL)::INT >= 5
),
parsed AS (
  SELECT person_id, line_no,
         timezone('UTC', timezone('Europe/London',
           coalesce(try_strptime(regexp_replace(upper(full_date || ' ' || time), '[^A-Z0-9: \-]', '', 'g'),
                                 '%Y-%m-%d %I:%M%p'),
                    try_strptime(regexp_replace(upper(full_date || ' ' || time), '[^A-Z0-9: \-]', '', 'g'),
                                 '%Y-%m-%d %I:%M %p')))) AS date_time,
         try_cast(split_part(mood, '-', 1) AS INTEGER) AS mood_score,
         CASE WHEN strpos(mood, '-') > 0 THEN substr(mood, strpos(mood, '-') + 1) END AS mood_category,
         activities, note_title, note
  FROM kept
)"""

JOURNAL_TABLES_SQL = f"""WITH {_ENTRIES.strip()}
SELECT person_id, date_time, mood_score, mood_category, note_title, note FROM parsed
WHERE date_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id, date_time ORDER BY line_no) = 1"""

_TAGS = _ENTRIES + r""",
pieces AS (
  SELECT person_id, line_no, date_time, unnest(string_split(activities, ' | ')) AS activities,
         unnest(generate_series(1, len(string_split(activities, ' | ')))) AS tag_pos
  FROM parsed WHERE activities IS NOT NULL AND activities <> ''
),
tags AS (
  SELECT person_id, row_number() OVER (PARTITION BY person_id ORDER BY line_no, tag_pos) AS id, date_time, activities
  FROM pieces
)"""

JOURNAL_TAGS_SQL = f"WITH {_TAGS.strip()}\nSELECT * FROM tags"

JOURNAL_TAG_COUNTS_SQL = f"""WITH {_TAGS.strip()}
SELECT person_id, lower(regexp_replace(activities, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS tag,
       count(*) AS n_uses, count(DISTINCT date_time) AS n_entries
FROM tags GROUP BY ALL"""

JOURNAL_TAG_MOODS_SQL = f"""WITH {_ENTRIES.strip()},
scored AS (SELECT row_number() OVER () AS entry, * FROM parsed WHERE mood_score IS NOT NULL),
tagged AS (
  SELECT DISTINCT entry, person_id, mood_score,
         lower(regexp_replace(piece, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS tag
  FROM (SELECT *, unnest(string_split(activities, ' | ')) AS piece FROM scored WHERE activities <> '')
),
tags AS (SELECT DISTINCT person_id, tag FROM tagged)
SELECT t.person_id, t.tag,
       count(g.entry) AS n_with, avg(s.mood_score) FILTER (g.entry IS NOT NULL) AS mood_with,
       count(*) - count(g.entry) AS n_without, avg(s.mood_score) FILTER (g.entry IS NULL) AS mood_without,
       avg(s.mood_score) FILTER (g.entry IS NOT NULL) - avg(s.mood_score) FILTER (g.entry IS NULL) AS difference
FROM tags t JOIN scored s ON s.person_id IS NOT DISTINCT FROM t.person_id
LEFT JOIN tagged g ON g.entry = s.entry AND g.tag = t.tag
GROUP BY ALL"""
