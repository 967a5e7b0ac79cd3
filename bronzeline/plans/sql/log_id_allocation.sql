-- Run-log ids for a new master run, its enabled objects and their two steps.
WITH objs AS (
  SELECT DISTINCT SourceSystemCode, SourceSchemaName, TargetTableName FROM source_object
  WHERE IsEnabled = 'Y' AND TargetTableName IS NOT NULL AND TargetTableName <> ''
), m AS (SELECT coalesce(max(Log_ID), 0) + 1 AS master FROM run_event),
k AS (
  SELECT *, row_number() OVER (ORDER BY SourceSystemCode NULLS FIRST, SourceSchemaName NULLS FIRST,
                                        TargetTableName NULLS FIRST) - 1 AS k
  FROM objs
)
SELECT k.SourceSystemCode, k.SourceSchemaName, k.TargetTableName,
       m.master AS master_log_id, m.master + 1 + 3 * k.k AS object_log_id,
       m.master + 2 + 3 * k.k AS extract_log_id, m.master + 3 + 3 * k.k AS load_log_id
FROM k, m
