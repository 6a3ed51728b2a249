WITH all_rows AS (
    SELECT 'readings' AS table_name, [ts::VARCHAR, servername] AS key, to_json(t) AS content,
           [averageconsumedwatts] AS amounts
    FROM readings AS t
    UNION ALL
    SELECT 'servers', [period::VARCHAR, servername], to_json(t), [watts] FROM servers AS t
    UNION ALL
    SELECT 'vms', [period::VARCHAR, vm_name], to_json(t), [cpu_cores] FROM vms AS t
    UNION ALL
    SELECT 'utilisation', [last_day(period)::VARCHAR, servername], to_json(t),
           [cpu_util, 100 - cpu_util]
    FROM utilisation AS t
    UNION ALL
    SELECT 'meters', [period::VARCHAR, datacenter], to_json(t), [building_energy, it_energy]
    FROM meters AS t
    UNION ALL
    SELECT 'factors', [country], to_json(t), [loc_m, mar_m] FROM factors AS t
),
keys AS (
    SELECT table_name, list_count(key) < len(key) AS has_null,
           count(*) AS listed, count(DISTINCT content) AS variants,
           count(*) FILTER (list_count(amounts) < len(amounts) OR list_min(amounts) < 0) AS bad
    FROM all_rows GROUP BY table_name, key
)
SELECT table_name,
       coalesce(sum(listed), 0)::BIGINT AS row_count,
       coalesce(sum(listed) FILTER (has_null), 0)::BIGINT AS null_key_rows,
       coalesce(sum(listed - variants), 0)::BIGINT AS copied_rows,
       count(*) FILTER (variants > 1 AND NOT has_null) AS conflicting_keys,
       coalesce(sum(bad), 0)::BIGINT AS bad_value_rows
FROM unnest(['readings', 'servers', 'vms', 'utilisation', 'meters', 'factors'])
     AS inputs(table_name)
LEFT JOIN keys USING (table_name)
GROUP BY table_name
