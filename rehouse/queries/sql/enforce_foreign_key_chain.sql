WITH customers AS (
    SELECT c_custkey, if(c_nationkey IS NOT NULL AND n_nationkey IS NULL, 'orphan', 'kept') AS fate
    FROM customer LEFT JOIN (SELECT DISTINCT n_nationkey FROM nation) ON n_nationkey = c_nationkey
), suppliers AS (
    SELECT s_suppkey, if(s_nationkey IS NOT NULL AND n_nationkey IS NULL, 'orphan', 'kept') AS fate
    FROM supplier LEFT JOIN (SELECT DISTINCT n_nationkey FROM nation) ON n_nationkey = s_nationkey
), placed AS (
    SELECT o_orderkey, CASE WHEN o_custkey IS NOT NULL AND c_custkey IS NULL THEN 'orphan'
                            WHEN c.fate <> 'kept' THEN 'cascaded' ELSE 'kept' END AS fate
    FROM orders LEFT JOIN customers c ON c_custkey = o_custkey
), lines AS (
    SELECT CASE WHEN (l_orderkey IS NOT NULL AND o_orderkey IS NULL) OR (l_partkey IS NOT NULL AND p_partkey IS NULL)
                     OR (l_suppkey IS NOT NULL AND s_suppkey IS NULL) THEN 'orphan'
                WHEN o.fate <> 'kept' OR s.fate <> 'kept' THEN 'cascaded' ELSE 'kept' END AS fate
    FROM lineitem
    LEFT JOIN placed o ON o_orderkey = l_orderkey
    LEFT JOIN part ON p_partkey = l_partkey
    LEFT JOIN suppliers s ON s_suppkey = l_suppkey
), fates AS (
    SELECT 'customer' AS table_name, fate FROM customers
    UNION ALL SELECT 'supplier', fate FROM suppliers
    UNION ALL SELECT 'orders', fate FROM placed
    UNION ALL SELECT 'lineitem', fate FROM lines
    UNION ALL SELECT unnest(['customer', 'supplier', 'orders', 'lineitem']), NULL
)
SELECT table_name, count(fate) AS n_rows, count(*) FILTER (fate = 'orphan') AS n_orphans,
       count(*) FILTER (fate = 'cascaded') AS n_cascaded, count(*) FILTER (fate = 'kept') AS n_kept
FROM fates
GROUP BY table_name
