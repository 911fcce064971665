"""Reference SQL (DuckDB dialect) for the spending jobs, used by the tests as an oracle."""

_CLEAN = r"""
clean AS (
  SELECT person_id, export_id, row_no, TransactionID AS transaction_id, CategoryA AS category_a,
         CategoryB AS category_b, Outlet AS outlet, Description AS description, Amount AS amount,
         coalesce(try_strptime(trim(Date), '%Y-%m-%d %H:%M:%S')::DATE, try_strptime(trim(Date), '%Y-%m-%d')::DATE,
                  try_strptime(trim(Date), '%d/%m/%Y')::DATE) AS date,
         Period AS period
  FROM spending
  WHERE (TransactionID IS NOT NULL)::INT + (CategoryA IS NOT NULL)::INT + (CategoryB IS NOT NULL)::INT
      + (Outlet IS NOT NULL)::INT + (Description IS NOT NULL)::INT + (Amount IS NOT NULL)::INT
      + (Date IS NOT NULL)::INT + (Period IS NOT NULL)::INT >= 3
)"""

_ACCEPTED = _CLEAN + r""",
accepted AS (
  SELECT * FROM clean
  WHERE transaction_id IS NOT NULL AND category_a IS NOT NULL AND category_b IS NOT NULL
    AND outlet IS NOT NULL AND date IS NOT NULL
)"""

SPEND_CLEAN_SQL = f"WITH {_CLEAN.strip()}\nSELECT * FROM clean"

SPEND_COMPLETE_ROWS_SQL = f"""WITH {_CLEAN.strip()}
SELECT * FROM clean
WHERE person_id IS NOT NULL AND export_id IS NOT NULL AND row_no IS NOT NULL AND transaction_id IS NOT NULL
  AND category_a IS NOT NULL AND category_b IS NOT NULL AND outlet IS NOT NULL AND description IS NOT NULL
  AND amount IS NOT NULL AND date IS NOT NULL AND period IS NOT NULL"""

SPEND_REJECTS_SQL = f"""WITH {_CLEAN.strip()}
SELECT export_id, row_no,
       list_filter([CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
                    CASE WHEN category_a IS NULL THEN 'category_a' END,
                    CASE WHEN category_b IS NULL THEN 'category_b' END,
                    CASE WHEN outlet IS NULL THEN 'outlet' END,
                    CASE WHEN date IS NULL THEN 'date' END], lambda x: x IS NOT NULL) AS failed
FROM clean
WHERE transaction_id IS NULL OR category_a IS NULL OR category_b IS NULL OR outlet IS NULL OR date IS NULL"""

SPEND_LOAD_SQL = f"""WITH {_ACCEPTED.strip()}
SELECT transaction_id, person_id, category_a, category_b, outlet, description, amount, date, period
FROM accepted
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY export_id DESC, row_no DESC) = 1"""

SPEND_UPSERT_STATS_SQL = f"""WITH {_ACCEPTED.strip()},
winners AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY export_id, transaction_id ORDER BY row_no DESC) = 1
),
chained AS (
  SELECT *, lag(struct_pack(person_id, category_a, category_b, outlet, description, amount, date, period))
              OVER (PARTITION BY transaction_id ORDER BY export_id) AS prev
  FROM winners
)
SELECT export_id,
       count(*) FILTER (WHERE prev IS NULL) AS added,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev IS DISTINCT FROM
           struct_pack(person_id, category_a, category_b, outlet, description, amount, date, period)) AS updated,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev IS NOT DISTINCT FROM
           struct_pack(person_id, category_a, category_b, outlet, description, amount, date, period)) AS unchanged
FROM chained GROUP BY export_id"""

SPEND_MONTHLY_BY_CATEGORY_SQL = f"""WITH loaded AS ({SPEND_LOAD_SQL})
SELECT person_id, date_trunc('month', date)::DATE AS month,
       lower(regexp_replace(category_a, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS category,
       round(sum(amount), 2) AS total, count(*) AS n
FROM loaded GROUP BY ALL"""

SPEND_EXPORT_RECONCILE_SQL = f"""WITH {_CLEAN.strip()},
keyed AS (
  SELECT * FROM clean WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY export_id, transaction_id ORDER BY row_no DESC) = 1
),
exports AS (
  SELECT DISTINCT person_id, export_id FROM clean
),
seq AS (
  SELECT person_id, export_id, lag(export_id) OVER (PARTITION BY person_id ORDER BY export_id) AS prev_export
  FROM exports
),
pairs AS (
  SELECT s.export_id, s.prev_export FROM seq s WHERE s.prev_export IS NOT NULL
),
cur AS (SELECT k.* FROM keyed k JOIN pairs p ON k.export_id = p.export_id),
old AS (SELECT p.export_id AS cur_export, k.* FROM keyed k JOIN pairs p ON k.export_id = p.prev_export),
joined AS (
  SELECT coalesce(c.export_id, o.cur_export) AS export_id, coalesce(c.transaction_id, o.transaction_id) AS tid,
         c.transaction_id IS NOT NULL AS in_cur, o.transaction_id IS NOT NULL AS in_old,
         c.category_a AS a_category_a, o.category_a AS e_category_a, c.category_b AS a_category_b,
         o.category_b AS e_category_b, c.outlet AS a_outlet, o.outlet AS e_outlet,
         c.description AS a_description, o.description AS e_description, c.amount AS a_amount, o.amount AS e_amount,
         c.date AS a_date, o.date AS e_date, c.period AS a_period, o.period AS e_period
  FROM cur c FULL JOIN old o ON c.export_id = o.cur_export AND c.transaction_id = o.transaction_id
)
SELECT export_id, tid AS transaction_id, 'missing' AS status, NULL::VARCHAR AS field, NULL::VARCHAR AS expected,
       NULL::VARCHAR AS actual FROM joined WHERE NOT in_cur
UNION ALL
SELECT export_id, tid, 'extra', NULL, NULL, NULL FROM joined WHERE NOT in_old
UNION ALL
SELECT export_id, tid, 'changed', f.field, f.expected, f.actual
FROM joined, LATERAL (
  SELECT * FROM (VALUES
    ('category_a', e_category_a, a_category_a, e_category_a IS DISTINCT FROM a_category_a),
    ('category_b', e_category_b, a_category_b, e_category_b IS DISTINCT FROM a_category_b),
    ('outlet', e_outlet, a_outlet, e_outlet IS DISTINCT FROM a_outlet),
    ('description', e_description, a_description, e_description IS DISTINCT FROM a_description),
    ('amount', e_amount::VARCHAR, a_amount::VARCHAR, e_amount IS DISTINCT FROM a_amount),
    ('date', e_date::VARCHAR, a_date::VARCHAR, e_date IS DISTINCT FROM a_date),
    ('period', e_period, a_period, e_period IS DISTINCT FROM a_period)
  ) AS v(field, expected, actual, differs) WHERE differs
) f
WHERE in_cur AND in_old"""

SPEND_VANISHED_TRANSACTIONS_SQL = f"""WITH {_CLEAN.strip()},
seen AS (SELECT person_id, transaction_id, max(export_id) AS last_seen_export FROM clean
         WHERE transaction_id IS NOT NULL GROUP BY ALL),
latest AS (SELECT person_id, max(export_id) AS last_export FROM clean GROUP BY ALL)
SELECT s.person_id, s.transaction_id, s.last_seen_export, l.last_export
FROM seen s JOIN latest l USING (person_id) WHERE s.last_seen_export < l.last_export"""

SPEND_TRANSACTION_HISTORY_SQL = f"""WITH {_CLEAN.strip()},
exports AS (
  SELECT person_id, export_id, row_number() OVER w AS number, lead(export_id) OVER w AS following
  FROM (SELECT DISTINCT person_id, export_id FROM spending) WINDOW w AS (PARTITION BY person_id ORDER BY export_id)
),
states AS (
  SELECT c.* EXCLUDE (row_no), number, following FROM clean c JOIN exports USING (person_id, export_id)
  WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person_id, export_id, transaction_id ORDER BY row_no DESC) = 1
),
runs AS (  -- consecutive exports with the same content share number - rank
  SELECT *, number - row_number() OVER (PARTITION BY person_id, transaction_id, category_a, category_b, outlet,
                                        description, amount, date, period ORDER BY number) AS run
  FROM states
)
SELECT person_id, transaction_id, min(export_id) AS from_export, arg_max(struct_pack(f := following), number).f AS to_export,
       category_a, category_b, outlet, description, amount, date, period
FROM runs GROUP BY person_id, transaction_id, run, category_a, category_b, outlet, description, amount, date, period"""

SPEND_RECURRING_SQL = f"""WITH loaded AS ({SPEND_LOAD_SQL}),
monthly AS (
  SELECT person_id, lower(regexp_replace(outlet, '^[\\s\\p{{Z}}\\x{{85}}]+|[\\s\\p{{Z}}\\x{{85}}]+$', '', 'g')) AS outlet,
         date_trunc('month', date)::DATE AS month, count(*) AS payments, sum(amount) AS spent
  FROM loaded WHERE amount > 0 AND isfinite(amount) GROUP BY ALL
),
runs AS (
  SELECT *, month - to_months(row_number() OVER (PARTITION BY person_id, outlet ORDER BY month)::INT) AS run FROM monthly
)
SELECT person_id, outlet, min(month) AS first_month, max(month) AS last_month, count(*)::INT AS months,
       sum(payments)::BIGINT AS payments, sum(spent) AS total, min(spent) AS lowest_month, max(spent) AS highest_month,
       max(month) >= (SELECT max(month) FROM monthly m WHERE m.person_id = runs.person_id) - INTERVAL 1 MONTH AS active
FROM runs GROUP BY person_id, outlet, run HAVING count(*) >= 3"""
