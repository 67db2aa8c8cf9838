SELECT l_orderkey, l_linenumber, count(*) AS n_rows, count(DISTINCT line) AS n_variants,
       if(l_linenumber IS NULL, 'null_key', 'duplicate') AS problem
FROM lineitem line
GROUP BY l_orderkey, l_linenumber
HAVING count(*) > 1 OR l_linenumber IS NULL
