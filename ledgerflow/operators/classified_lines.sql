-- Classified ledger lines in branch-and-union form (DuckDB dialect): each route
-- is its own branch over the lines the earlier routes left, then all branches
-- are stacked. Needs a scalar fold_text(text) -> text (NFKD, combining marks
-- removed, lower case, null -> '') registered by the caller.
WITH kept AS (
    SELECT * FROM ledger_entries
    WHERE class_name IS NULL OR class_name NOT IN ('Cost Sharing', 'Outros Custos não Operacionais')
),
base AS (
    SELECT k.*, c.management_account, c.package, c.row_no AS chart_row_no
    FROM kept k JOIN account_chart c ON k.account = c.account
),
coll AS (
    SELECT b.*,
        regexp_replace(
            fold_text(CASE WHEN instr(coalesce(memo, ''), '-') > 0
                           THEN substr(coalesce(memo, ''), instr(coalesce(memo, ''), '-') + 1)
                           ELSE coalesce(memo, '') END),
            '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]',
            '', 'g') AS memo_key,
        CASE WHEN supplier = '0' THEN '' ELSE fold_text(supplier) END AS supplier_key
    FROM base b
    WHERE coalesce(contains(shareholder_group, 'Cobrança'), false)
),
cm AS (
    SELECT DISTINCT memo, supplier, finalization, cost_group FROM cost_mappings
),
cmk AS (
    SELECT finalization, cost_group,
        regexp_replace(fold_text(memo),
            '[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]',
            '', 'g') AS memo_key,
        fold_text(supplier) AS supplier_key
    FROM cm
),
coll_hit AS (
    SELECT c.*, k.finalization, k.cost_group
    FROM coll c JOIN cmk k ON c.supplier_key = k.supplier_key AND c.memo_key = k.memo_key
),
rank1 AS (
    -- Rows equal in every ledger column but row_no, and in what the chart, the cost map
    -- and the override gave, are one: that with the smallest row_no.
    SELECT * EXCLUDE (finalization, cost_group) FROM (
        SELECT h.* EXCLUDE (row_no, chart_row_no, memo_key, supplier_key), o.destination_account, min(h.row_no) AS row_no
        FROM coll_hit h JOIN group_overrides o ON h.cost_group = o.cost_group
        GROUP BY ALL
    )
),
casc AS (
    SELECT * FROM base b
    WHERE NOT coalesce(contains(b.shareholder_group, 'Cobrança'), false)
    UNION ALL
    SELECT * EXCLUDE (memo_key, supplier_key) FROM coll c
    WHERE NOT EXISTS (SELECT 1 FROM cmk k WHERE c.supplier_key = k.supplier_key AND c.memo_key = k.memo_key)
),
t2 AS (
    SELECT c.*, c.account AS destination_account
    FROM casc c JOIN class_account_rules r ON c.class_name = r.class_name AND c.account = r.account
),
rest2 AS (
    SELECT * FROM casc c
    WHERE NOT EXISTS (SELECT 1 FROM class_account_rules r WHERE c.class_name = r.class_name AND c.account = r.account)
),
pairs AS (SELECT DISTINCT class_name, management_account FROM class_account_rules),
t3 AS (
    SELECT c.*, c.account AS destination_account
    FROM rest2 c JOIN pairs p ON c.class_name = p.class_name AND c.management_account = p.management_account
),
rest3 AS (
    SELECT * FROM rest2 c
    WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE c.class_name = p.class_name
                      AND c.management_account = p.management_account)
),
special AS (
    SELECT * FROM class_policies WHERE treatment IN ('Utilizar Reclassificador', 'Consultoria')
),
normal AS (
    SELECT * FROM class_policies
    WHERE treatment IS NULL OR treatment NOT IN ('Utilizar Reclassificador', 'Consultoria')
),
sp AS (
    SELECT c.*, s.treatment FROM rest3 c JOIN special s ON c.class_name = s.class_name
),
t5 AS (
    SELECT * EXCLUDE (treatment), '8176300000000000031000000' AS destination_account
    FROM sp WHERE treatment = 'Consultoria'
),
rest5 AS (
    SELECT * FROM rest3 c WHERE NOT EXISTS (SELECT 1 FROM special s WHERE c.class_name = s.class_name)
),
t4 AS (
    SELECT c.*, n.default_account AS destination_account
    FROM rest5 c JOIN normal n ON c.class_name = n.class_name
),
review AS (
    SELECT * FROM sp WHERE treatment <> 'Consultoria'
    UNION ALL
    SELECT *, CAST(NULL AS VARCHAR) AS treatment FROM rest5 c
    WHERE NOT EXISTS (SELECT 1 FROM normal n WHERE c.class_name = n.class_name)
),
t6 AS (
    SELECT r.* EXCLUDE (treatment),
        CASE WHEN p.entry_id IS NOT NULL THEN p.adjusted_account ELSE r.account END AS destination_account
    FROM review r LEFT JOIN predicted_accounts p ON r.entry_id = p.entry_id
)
SELECT * EXCLUDE (chart_row_no), 'Cobrança' AS route, 1 AS route_rank FROM (SELECT *, NULL AS chart_row_no FROM rank1)
UNION ALL BY NAME
SELECT * EXCLUDE (chart_row_no), 'Match conta x classe' AS route, 2 AS route_rank FROM t2
UNION ALL BY NAME
SELECT * EXCLUDE (chart_row_no), 'Match classe conta OM' AS route, 3 AS route_rank FROM t3
UNION ALL BY NAME
SELECT * EXCLUDE (chart_row_no), 'Arbitrado classe' AS route, 4 AS route_rank FROM t4
UNION ALL BY NAME
SELECT * EXCLUDE (chart_row_no), 'Consultorias' AS route, 5 AS route_rank FROM t5
UNION ALL BY NAME
SELECT * EXCLUDE (chart_row_no), 'Reclassificador' AS route, 6 AS route_rank FROM t6
