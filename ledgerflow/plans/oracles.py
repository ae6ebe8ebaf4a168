"""DuckDB SQL stating what some jobs return, over views named like the tables.

Only jobs whose result plain SQL can state exactly are here: the collection
keys need Unicode compatibility folding, which DuckDB lacks, so the cascade is
checked in the tests against ``operators/classified_lines.sql`` with a
registered fold function instead.
"""

# Python's str.isspace() characters, as a regular-expression class.
WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
DECIMAL_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
KEPT = "(class_name IS NULL OR class_name NOT IN ('Cost Sharing', 'Outros Custos não Operacionais'))"

EXCLUDED_CLASS_FILTER_SQL = f"SELECT row_no, class_name, amount FROM ledger_entries WHERE {KEPT}"

CHART_ENRICHED_LINES_SQL = f"""
SELECT l.row_no, l.account, c.management_account, c.package, l.amount
FROM ledger_entries l JOIN account_chart c ON l.account = c.account
WHERE {KEPT.replace('class_name', 'l.class_name')}
"""

COLLECTION_FLAG_SQL = """
SELECT row_no, coalesce(contains(shareholder_group, 'Cobrança'), false) AS is_collection FROM ledger_entries
"""

POLICY_SPECIAL_FLAG_SQL = """
SELECT class_name, treatment, default_account,
       coalesce(treatment IN ('Utilizar Reclassificador', 'Consultoria'), false) AS special
FROM class_policies
"""

CLASS_MANAGEMENT_PAIRS_SQL = "SELECT DISTINCT class_name, management_account FROM class_account_rules"

FIRST_CHART_ROW_SQL = """
SELECT account, row_no, package FROM (
    SELECT account, row_no, package, row_number() OVER (PARTITION BY account ORDER BY row_no) AS rn
    FROM account_chart WHERE account IS NOT NULL
) WHERE rn = 1
"""

LEDGER_CHART_SIDES_SQL = """
SELECT 'left_only' AS side, l.row_no AS left_row_no, CAST(NULL AS BIGINT) AS right_row_no, l.account
FROM ledger_entries l WHERE NOT EXISTS (SELECT 1 FROM account_chart c WHERE c.account = l.account)
UNION ALL
SELECT 'matched', l.row_no, c.row_no, l.account FROM ledger_entries l JOIN account_chart c ON l.account = c.account
UNION ALL
SELECT 'right_only', CAST(NULL AS BIGINT), c.row_no, c.account
FROM account_chart c WHERE NOT EXISTS (SELECT 1 FROM ledger_entries l WHERE c.account = l.account)
"""

SUPPLIER_SENTINEL_SQL = """
SELECT row_no, supplier AS input, CASE WHEN supplier = '0' THEN '' ELSE supplier END AS output FROM ledger_entries
"""

SUPPLIER_MEMO_TEXT_SQL = """
SELECT row_no, supplier AS input, coalesce(supplier, '') || '_' || coalesce(memo, '') AS output FROM ledger_entries
"""

MEMO_AFTER_FIRST_DASH_SQL = """
SELECT row_no, memo AS input,
       CASE WHEN instr(coalesce(memo, ''), '-') > 0
            THEN substr(coalesce(memo, ''), instr(coalesce(memo, ''), '-') + 1)
            ELSE coalesce(memo, '') END AS output
FROM ledger_entries
"""

MEMO_WITHOUT_WHITESPACE_SQL = f"""
SELECT row_no, memo AS input, regexp_replace(coalesce(memo, ''), '{WS}', '', 'g') AS output FROM ledger_entries
"""

NUMERIC_CODE_EXPR = f"""CASE WHEN regexp_full_match(cost_center, '{DECIMAL_TEXT}')
          AND TRY_CAST(cost_center AS DECIMAL(38, 10)) = floor(TRY_CAST(cost_center AS DECIMAL(38, 10)))
     THEN TRY_CAST(TRY_CAST(cost_center AS DECIMAL(38, 10)) AS BIGINT) END"""

COST_CENTER_CODE_SQL = f"SELECT row_no, cost_center AS input, {NUMERIC_CODE_EXPR} AS output FROM ledger_entries"

PERIOD_TEXT_SQL = """
SELECT row_no, strftime(period, '%Y-%m-%d') AS input, strftime(period, '%d/%m/%Y') AS output FROM ledger_entries
"""

MATRIX_KEYS_SQL = """
SELECT row_no, coalesce(class_code, 'nan') || '-' || coalesce(class_name, 'nan') AS cv_matrix,
       'GC-' || coalesce(account_group, 'nan') AS gc_matrix
FROM ledger_entries
"""

PREDICTION_KEY_TEXT_SQL = """
SELECT entry_id, CAST(CAST(CAST(entry_id AS DOUBLE) AS HUGEINT) AS VARCHAR) AS output FROM predicted_accounts
"""

LEDGER_AS_DELIVERED_SQL = """
SELECT row_no, CAST(entry_id AS VARCHAR) AS entry_id, period, account, amount, supplier, memo, cost_center,
       class_name, shareholder_group
FROM ledger_entries
"""

CHART_ROWS_SQL = "SELECT row_no, account, management_account, package FROM account_chart"

PREDICTION_ROWS_SQL = "SELECT CAST(entry_id AS VARCHAR) AS entry_id, adjusted_account FROM predicted_accounts"

GROUP_OVERRIDE_RULES_SQL = "SELECT cost_group, destination_account FROM group_overrides"

REGISTRY_CODES_SQL = f"""
SELECT DISTINCT CAST(trunc(TRY_CAST(cost_center AS DECIMAL(38, 10))) AS BIGINT) AS code
FROM cost_center_registry WHERE regexp_full_match(cost_center, '{DECIMAL_TEXT}')
"""

UNREGISTERED_ACCOUNTS_SQL = f"""
SELECT period, account AS code, arg_min(account_name, row_no) AS description,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS amount
FROM ledger_entries l
WHERE {KEPT} AND NOT EXISTS (SELECT 1 FROM account_chart c WHERE c.account = l.account)
GROUP BY period, account
"""

UNREGISTERED_COST_CENTERS_SQL = f"""
WITH reg AS ({REGISTRY_CODES_SQL}),
lines AS (SELECT *, {NUMERIC_CODE_EXPR} AS num FROM ledger_entries)
SELECT period, cost_center AS code, arg_min(cost_center_name, row_no) AS description,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS amount
FROM lines l
WHERE l.num IS NULL OR NOT EXISTS (SELECT 1 FROM reg WHERE reg.code = l.num)
GROUP BY period, cost_center
"""

COST_CENTER_EXCEPTION_TREND_SQL = f"""
SELECT code, count(DISTINCT period) AS periods, min(period) AS first_period, max(period) AS last_period,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS amount
FROM ({UNREGISTERED_COST_CENTERS_SQL}) GROUP BY code
"""

LATE_ENTRIES_SQL = """
SELECT period, CAST((year(period) * 12 + month(period)) - (year(entry_date) * 12 + month(entry_date)) AS INTEGER)
           AS lag_months,
       count(*) AS rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS amount, max(loaded_at) AS last_loaded_at
FROM ledger_entries GROUP BY ALL
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT min(row_no) AS first_row_no, period, entry_id, count(*) AS copies, amount
FROM ledger_entries
GROUP BY entry_id, period, entry_date, shareholder_group, account_group, account, account_name, amount, memo,
         supplier, cost_center, cost_center_name, class_code, class_name, original_chart, gaap_account,
         legal_entity, division, area, manual_adjustment, posted_by, classification, document, loaded_at
HAVING count(*) >= 2
"""

POLICY_CONFLICTS_SQL = """
SELECT class_name, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(treatment) FILTER (WHERE treatment IS NOT NULL))), []) AS treatments,
       coalesce(list_sort(list_distinct(list(default_account) FILTER (WHERE default_account IS NOT NULL))), [])
           AS default_accounts
FROM class_policies GROUP BY class_name HAVING count(*) >= 2
"""

CHART_DUPLICATES_SQL = f"""
WITH firsts AS ({FIRST_CHART_ROW_SQL})
SELECT c.account, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(c.package) FILTER (WHERE c.package IS NOT NULL))), []) AS packages,
       any_value(f.package) AS first_package
FROM account_chart c JOIN firsts f ON f.account = c.account
GROUP BY c.account HAVING count(*) >= 2
"""

LEDGER_BY_PERIOD_SQL = """
SELECT period, count(*) AS lines, count(DISTINCT entry_id) AS entries,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18, 2)) AS amount
FROM ledger_entries GROUP BY period
"""

SHEET_HEADERS_SQL = f"""
WITH m AS (
    SELECT *, CASE sheet_name WHEN 'Base' THEN 'Nome classe de valor' WHEN 'Unico CV' THEN 'Classe de valor'
                              WHEN 'Planilha1' THEN 'HISTORICO_2' END AS marker
    FROM rule_sheet_rows
),
hits AS (
    SELECT file_path, sheet_name, row_number, cells FROM m
    WHERE row_number BETWEEN 1 AND 15 AND marker IS NOT NULL
      AND coalesce(list_bool_or(list_transform(cells,
              lambda x: regexp_replace(x, '^{WS}+|{WS}+$', '', 'g') = marker)), false)
),
firsts AS (SELECT file_path, sheet_name, min(row_number) AS header_row FROM hits GROUP BY ALL)
SELECT s.file_path, s.sheet_name, f.header_row, h.cells AS header
FROM (SELECT DISTINCT file_path, sheet_name FROM rule_sheet_rows) s
LEFT JOIN firsts f ON f.file_path = s.file_path AND f.sheet_name = s.sheet_name
LEFT JOIN hits h ON h.file_path = f.file_path AND h.sheet_name = f.sheet_name AND h.row_number = f.header_row
"""

ORACLE_SQL: dict[str, str] = {
    "exclude_classes": EXCLUDED_CLASS_FILTER_SQL,
    "enrich_with_chart": CHART_ENRICHED_LINES_SQL,
    "split_collections": COLLECTION_FLAG_SQL,
    "split_policy": POLICY_SPECIAL_FLAG_SQL,
    "distinct_class_management": CLASS_MANAGEMENT_PAIRS_SQL,
    "first_row_per_key": FIRST_CHART_ROW_SQL,
    "three_way_join": LEDGER_CHART_SIDES_SQL,
    "blank_sentinel": SUPPLIER_SENTINEL_SQL,
    "supplier_memo": SUPPLIER_MEMO_TEXT_SQL,
    "text_after_first": MEMO_AFTER_FIRST_DASH_SQL,
    "strip_whitespace": MEMO_WITHOUT_WHITESPACE_SQL,
    "numeric_code": COST_CENTER_CODE_SQL,
    "format_period": PERIOD_TEXT_SQL,
    "matrix_keys": MATRIX_KEYS_SQL,
    "canonical_key": PREDICTION_KEY_TEXT_SQL,
    "cost_center_exception_trend": COST_CENTER_EXCEPTION_TREND_SQL,
    "late_entry_report": LATE_ENTRIES_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERIES_SQL,
    "class_policy_conflicts": POLICY_CONFLICTS_SQL,
    "chart_duplicate_accounts": CHART_DUPLICATES_SQL,
    "ledger_ingest": LEDGER_BY_PERIOD_SQL,
}
