"""Audit jobs over a snapshot folder: parity, orphans, distributions, placeholders, coverage.

Each job compares the old snapshot with the migrated target (or checks one
side for leftovers of the migration) and returns a small result table.
The ``*_SQL`` constants state the same results in plain SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordbridge.operators import audit as A
from recordbridge.operators import crosswalk as X
from recordbridge.sources.snapshot import read_table

LINE_MODEL = "account.move.line"
ADMIN_PARTNER = 3
CHATTER_OWNERS = {"sale.order": "sale_order", "account.move": "account_move", "res.partner": "partner"}


def _mapped_move_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Source ledger lines whose move has an account.move entry."""
    moves = X.entries(read_table(spark, folder, "id_map"), "account.move").select(F.col("src_id").alias("move_id"))
    return read_table(spark, folder, "move_line").join(moves, "move_id", "left_semi")


def count_parity(spark: SparkSession, folder: str) -> DataFrame:
    return A.count_parity(
        read_table(spark, folder, "move_line"),
        read_table(spark, folder, "target_move_line"),
        read_table(spark, folder, "id_map"),
        LINE_MODEL,
    )


COUNT_PARITY_SQL = """
WITH c AS (
  SELECT (SELECT COUNT(*) FROM move_line) AS s, (SELECT COUNT(*) FROM target_move_line) AS t,
         (SELECT COUNT(*) FROM id_map WHERE model = 'account.move.line') AS m
)
SELECT 'account.move.line' AS model, CAST(s AS BIGINT) AS source_count, CAST(t AS BIGINT) AS target_count,
       CAST(m AS BIGINT) AS mapped_count,
       CASE WHEN m = 0 THEN 'info' WHEN t >= m THEN 'ok' ELSE 'warn' END AS status
FROM c
"""


def totals_parity(spark: SparkSession, folder: str) -> DataFrame:
    return A.totals_parity(
        read_table(spark, folder, "move_line"), read_table(spark, folder, "target_move_line"), read_table(spark, folder, "id_map")
    )


TOTALS_PARITY_SQL = """
WITH s AS (
  SELECT CAST(COALESCE(SUM(debit), 0) AS DECIMAL(18,2)) AS d, CAST(COALESCE(SUM(credit), 0) AS DECIMAL(18,2)) AS c
  FROM move_line WHERE move_id IN (SELECT src_id FROM id_map WHERE model = 'account.move')
), t AS (
  SELECT CAST(COALESCE(SUM(debit), 0) AS DECIMAL(18,2)) AS d, CAST(COALESCE(SUM(credit), 0) AS DECIMAL(18,2)) AS c
  FROM target_move_line
), m AS (
  SELECT 'debit' AS measure, s.d AS source_sum, t.d AS target_sum FROM s, t
  UNION ALL SELECT 'credit', s.c, t.c FROM s, t
), p AS (
  SELECT *, CASE WHEN source_sum = 0 THEN CASE WHEN target_sum = 0 THEN 0.0 END
                 ELSE ABS(CAST(target_sum AS DOUBLE) - CAST(source_sum AS DOUBLE)) / ABS(CAST(source_sum AS DOUBLE)) * 100.0
            END AS pct FROM m
)
SELECT measure, source_sum, target_sum, pct,
       CASE WHEN source_sum = 0 AND target_sum = 0 THEN 'ok' WHEN source_sum = 0 THEN 'fail'
            WHEN pct < 0.01 THEN 'ok' WHEN pct < 1 THEN 'warn' ELSE 'fail' END AS status
FROM p
"""

FIELD_DIFF_FIELDS = ("debit", "credit", "balance", "name", "date")


def field_diff(spark: SparkSession, folder: str) -> DataFrame:
    xw = read_table(spark, folder, "id_map")
    return A.field_diff(
        read_table(spark, folder, "move_line"),
        read_table(spark, folder, "target_move_line"),
        X.entries(xw, LINE_MODEL),
        FIELD_DIFF_FIELDS,
        {"partner_id": X.entries(xw, "res.partner")},
    )


FIELD_DIFF_SQL = """
WITH lm AS (SELECT src_id, MAX(dst_id) AS dst_id FROM id_map WHERE model = 'account.move.line' GROUP BY src_id),
pm AS (SELECT src_id, MAX(dst_id) AS dst_id FROM id_map WHERE model = 'res.partner' GROUP BY src_id),
j AS (
  SELECT s.debit AS sd, s.credit AS sc, s.balance AS sb, s.name AS sn, s.date AS sdt, pm.dst_id AS sp,
         t.id AS tid, t.debit AS td, t.credit AS tc, t.balance AS tb, t.name AS tn, t.date AS tdt, t.partner_id AS tp
  FROM lm JOIN move_line s ON s.id = lm.src_id LEFT JOIN target_move_line t ON t.id = lm.dst_id
  LEFT JOIN pm ON pm.src_id = s.partner_id
), a AS (
  SELECT COUNT(*) FILTER (WHERE tid IS NULL) AS missing, COUNT(*) FILTER (WHERE tid IS NOT NULL) AS present,
         COUNT(*) FILTER (WHERE tid IS NOT NULL AND sd IS DISTINCT FROM td) AS m_debit,
         COUNT(*) FILTER (WHERE tid IS NOT NULL AND sc IS DISTINCT FROM tc) AS m_credit,
         COUNT(*) FILTER (WHERE tid IS NOT NULL AND sb IS DISTINCT FROM tb) AS m_balance,
         COUNT(*) FILTER (WHERE tid IS NOT NULL AND sn IS DISTINCT FROM tn) AS m_name,
         COUNT(*) FILTER (WHERE tid IS NOT NULL AND sdt IS DISTINCT FROM tdt) AS m_date,
         COUNT(*) FILTER (WHERE tid IS NOT NULL AND sp IS NOT NULL) AS c_partner,
         COUNT(*) FILTER (WHERE tid IS NOT NULL AND sp IS NOT NULL AND sp IS DISTINCT FROM tp) AS m_partner
  FROM j
)
SELECT f AS field, CAST(c AS BIGINT) AS checked, CAST(m AS BIGINT) AS mismatched, CAST(missing AS BIGINT) AS missing
FROM (
  SELECT 'debit' AS f, present AS c, m_debit AS m, missing FROM a
  UNION ALL SELECT 'credit', present, m_credit, missing FROM a
  UNION ALL SELECT 'balance', present, m_balance, missing FROM a
  UNION ALL SELECT 'name', present, m_name, missing FROM a
  UNION ALL SELECT 'date', present, m_date, missing FROM a
  UNION ALL SELECT 'partner_id', c_partner, m_partner, missing FROM a
)
"""


def orphan_check(spark: SparkSession, folder: str) -> DataFrame:
    owners = {model: read_table(spark, folder, table) for model, table in CHATTER_OWNERS.items()}
    return A.orphan_check(read_table(spark, folder, "mail_message"), owners)


ORPHAN_CHECK_SQL = """
SELECT m.model, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE NOT (
         (m.model = 'sale.order' AND m.res_id IN (SELECT id FROM sale_order))
         OR (m.model = 'account.move' AND m.res_id IN (SELECT id FROM account_move))
         OR (m.model = 'res.partner' AND m.res_id IN (SELECT id FROM partner))) OR m.res_id IS NULL) AS BIGINT) AS broken
FROM mail_message m GROUP BY m.model
"""


def distribution_diff(spark: SparkSession, folder: str) -> DataFrame:
    xw = read_table(spark, folder, "id_map")
    source = X.remap_foreign_key(
        _mapped_move_lines(spark, folder).select("account_id"), "account_id", X.entries(xw, "account.account")
    )
    target = read_table(spark, folder, "target_move_line").select("account_id")
    return A.distribution_diff(source, target, "account_id")


DISTRIBUTION_DIFF_SQL = """
WITH am AS (SELECT src_id, MAX(dst_id) AS dst_id FROM id_map WHERE model = 'account.account' GROUP BY src_id),
s AS (
  SELECT am.dst_id AS account_id, COUNT(*) AS n FROM move_line l LEFT JOIN am ON am.src_id = l.account_id
  WHERE l.move_id IN (SELECT src_id FROM id_map WHERE model = 'account.move') GROUP BY am.dst_id
), t AS (SELECT account_id, COUNT(*) AS n FROM target_move_line GROUP BY account_id)
SELECT COALESCE(s.account_id, t.account_id) AS account_id, CAST(COALESCE(s.n, 0) AS BIGINT) AS source_count,
       CAST(COALESCE(t.n, 0) AS BIGINT) AS target_count,
       CASE WHEN COALESCE(s.n, 0) = COALESCE(t.n, 0) THEN 'ok' ELSE 'warn' END AS status
FROM s FULL OUTER JOIN t ON s.account_id IS NOT DISTINCT FROM t.account_id
"""


def placeholder_share(spark: SparkSession, folder: str) -> DataFrame:
    moves = read_table(spark, folder, "account_move").filter(F.col("state") == "posted")
    messages = read_table(spark, folder, "mail_message")
    unnamed = A.placeholder_share("unnamed_posted", moves, F.col("name") == "/", 0.0)
    admin = A.placeholder_share("admin_author", messages, F.col("author_id") == ADMIN_PARTNER, 0.0)
    return unnamed.unionByName(admin)


PLACEHOLDER_SHARE_SQL = """
WITH c AS (
  SELECT 'unnamed_posted' AS "check", COUNT(*) AS rows, COUNT(*) FILTER (WHERE name = '/') AS matches
  FROM account_move WHERE state = 'posted'
  UNION ALL
  SELECT 'admin_author', COUNT(*), COUNT(*) FILTER (WHERE author_id = 3) FROM mail_message
)
SELECT "check", CAST(rows AS BIGINT) AS rows, CAST(matches AS BIGINT) AS matches,
       CASE WHEN rows = 0 THEN 0.0 ELSE CAST(matches AS DOUBLE) / rows END AS share,
       CASE WHEN (CASE WHEN rows = 0 THEN 0.0 ELSE CAST(matches AS DOUBLE) / rows END) <= 0 THEN 'ok' ELSE 'fail' END AS status
FROM c
"""


def completeness(spark: SparkSession, folder: str) -> DataFrame:
    return A.completeness(read_table(spark, folder, "partner"), "is_company", ["name", "email", "vat"])


COMPLETENESS_SQL = """
SELECT is_company, c AS "column", CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_full_match(v, '\\s*') AND v <> '/') AS BIGINT) AS filled
FROM (
  SELECT is_company, 'name' AS c, name AS v FROM partner
  UNION ALL SELECT is_company, 'email', email FROM partner
  UNION ALL SELECT is_company, 'vat', vat FROM partner
) GROUP BY is_company, c
"""


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The old ledger and order schemas against the migrated ledger's schema."""
    source = A.catalog(
        spark,
        {
            "account_move_line": read_table(spark, folder, "move_line").schema,
            "sale_order": read_table(spark, folder, "sale_order").schema,
        },
    )
    target = A.catalog(spark, {"account_move_line": read_table(spark, folder, "target_move_line").schema})
    return A.schema_diff(source, target)


def compare_sets(spark: SparkSession, folder: str) -> DataFrame:
    return A.compare_sets(
        F.col("name"), read_table(spark, folder, "product"), F.col("name"), read_table(spark, folder, "sale_order_line")
    )


COMPARE_SETS_SQL = """
SELECT l.name, l.name IN (SELECT trim(name) FROM sale_order_line WHERE name IS NOT NULL) AS found
FROM (SELECT DISTINCT trim(name) AS name FROM product WHERE trim(name) <> '') l
"""


def mapping_coverage(spark: SparkSession, folder: str) -> DataFrame:
    entries = X.entries(read_table(spark, folder, "id_map"), "res.partner")
    return A.mapping_coverage(read_table(spark, folder, "move_line"), "partner_id", entries)


MAPPING_COVERAGE_SQL = """
WITH p AS (
  SELECT partner_id, COUNT(*) AS n, partner_id IN (SELECT src_id FROM id_map WHERE model = 'res.partner') AS m
  FROM move_line WHERE partner_id IS NOT NULL GROUP BY partner_id
)
SELECT CAST(COUNT(*) FILTER (WHERE m) AS BIGINT) AS distinct_mapped, CAST(COUNT(*) FILTER (WHERE NOT m) AS BIGINT) AS distinct_unmapped,
       CAST(COALESCE(SUM(n) FILTER (WHERE m), 0) AS BIGINT) AS rows_mapped,
       CAST(COALESCE(SUM(n) FILTER (WHERE NOT m), 0) AS BIGINT) AS rows_unmapped
FROM p
"""


def value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.value_profile(read_table(spark, folder, "account_move"))


VALUE_PROFILE_SQL = """
SELECT move_type, COALESCE(payment_state, '') AS payment_state, CAST(COUNT(*) AS BIGINT) AS moves,
       CAST(SUM(amount_total) AS DECIMAL(18,2)) AS total, CAST(SUM(amount_residual) AS DECIMAL(18,2)) AS residual
FROM account_move GROUP BY 1, 2 ORDER BY moves DESC, 1, 2
"""


def link_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return A.link_distribution(read_table(spark, folder, "sale_order_line"), read_table(spark, folder, "account_tax"))


LINK_DISTRIBUTION_SQL = """
WITH l AS (SELECT DISTINCT id, UNNEST(tax_ids) AS tax_id FROM sale_order_line)
SELECT l.tax_id, t.name, CAST(COUNT(*) AS BIGINT) AS lines FROM l LEFT JOIN account_tax t ON t.id = l.tax_id
GROUP BY l.tax_id, t.name
UNION ALL
SELECT NULL, NULL, CAST(COUNT(*) AS BIGINT) FROM sale_order_line WHERE len(tax_ids) = 0
"""


SCHEMA_DIFF_SQL = """
WITH s AS (
  SELECT 'account_move_line' AS table_name, column_name, column_type FROM (DESCRIBE move_line)
  UNION ALL SELECT 'sale_order', column_name, column_type FROM (DESCRIBE sale_order)
), t AS (SELECT 'account_move_line' AS table_name, column_name, column_type FROM (DESCRIBE target_move_line)),
st AS (SELECT DISTINCT table_name FROM s), tt AS (SELECT DISTINCT table_name FROM t)
SELECT 'table_only_source' AS kind, table_name, CAST(NULL AS VARCHAR) AS column_name FROM st
WHERE table_name NOT IN (SELECT table_name FROM tt)
UNION ALL
SELECT 'table_only_target', table_name, NULL FROM tt WHERE table_name NOT IN (SELECT table_name FROM st)
UNION ALL
SELECT CASE WHEN s.column_name IS NULL THEN 'added' WHEN t.column_name IS NULL THEN 'removed' ELSE 'retyped' END,
       COALESCE(s.table_name, t.table_name), COALESCE(s.column_name, t.column_name)
FROM (SELECT * FROM s WHERE table_name IN (SELECT table_name FROM tt)) s
FULL OUTER JOIN (SELECT * FROM t WHERE table_name IN (SELECT table_name FROM st)) t
  ON s.table_name = t.table_name AND s.column_name = t.column_name
WHERE s.column_name IS NULL OR t.column_name IS NULL OR s.column_type <> t.column_type
"""


def migration_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every parity, orphan, distribution and placeholder check in one graded table.

    Rows are ``(check, subject, status, detail)``; the scorecard totals them.
    """
    parts = [
        A.as_checks(
            count_parity(spark, folder), "count_parity", F.col("model"), F.col("status"),
            F.format_string("source %d, target %d, mapped %d", "source_count", "target_count", "mapped_count"),
        ),
        A.as_checks(
            totals_parity(spark, folder), "totals_parity", F.col("measure"), F.col("status"),
            F.format_string("source %s, target %s", F.col("source_sum").cast("string"), F.col("target_sum").cast("string")),
        ),
        A.as_checks(
            orphan_check(spark, folder), "orphan_check", F.col("model"), A.orphan_status(F.col("broken")),
            F.format_string("%d of %d rows broken", "broken", "rows"),
        ),
        A.as_checks(
            distribution_diff(spark, folder), "distribution_diff", F.col("account_id"), F.col("status"),
            F.format_string("source %d, target %d", "source_count", "target_count"),
        ),
        A.as_checks(
            placeholder_share(spark, folder), "placeholder_share", F.col("check"), F.col("status"),
            F.format_string("%d of %d rows", "matches", "rows"),
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of ok, warn and fail over the whole migration audit; 'info' is left out."""
    return A.scorecard(migration_audit(spark, folder))


#: Mapped lines that are compared for each account.
SPOT_CHECK_LINES = 200
SPOT_CHECK_COLUMNS = ["debit", "credit", "balance", "date", "name"]


def spot_check(spark: SparkSession, folder: str, move_names: list[str] | None = None) -> DataFrame:
    """Mapped ledger lines compared value by value with their target lines.

    Checks the lines of the named source moves when ``move_names`` is given,
    else a fixed number of mapped lines of each account. Amounts agree within 0.01.
    """
    line_xw = X.entries(read_table(spark, folder, "id_map"), LINE_MODEL)
    src = read_table(spark, folder, "move_line")
    if move_names:
        moves = read_table(spark, folder, "account_move").filter(F.col("name").isin(*move_names)).select(
            F.col("id").alias("move_id")
        )
        src = src.join(moves, "move_id", "left_semi")
    expected = line_xw.join(src.withColumnRenamed("id", "src_id"), "src_id").withColumnRenamed("dst_id", "id")
    if not move_names:
        expected = A.stable_sample(expected, "account_id", "src_id", SPOT_CHECK_LINES)
    actual = read_table(spark, folder, "target_move_line")
    return A.spot_check(expected.select("id", *SPOT_CHECK_COLUMNS), actual, "id", SPOT_CHECK_COLUMNS)
