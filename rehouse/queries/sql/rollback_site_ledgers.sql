WITH ledgers AS (
    SELECT site_id, list(entry ORDER BY applied_at DESC NULLS FIRST, version DESC) AS entries,
           if(NOT starts_with(entries[1].rollback_sql, '-- WARNING'), 1, 0) AS n_removed
    FROM schema_versions entry
    GROUP BY site_id
)
SELECT site_id, entries[1].version AS version, if(n_removed = 1, 'rolled_back', 'refused') AS outcome,
       len(entries) - n_removed AS n_left, entries[1 + n_removed].version AS new_head
FROM ledgers
