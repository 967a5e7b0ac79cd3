-- One run's load plan: enabled, due objects with names, mode and log ids.
WITH d AS (
  SELECT DISTINCT o.* FROM source_object o
  WHERE o.IsEnabled = 'Y' AND o.TargetTableName IS NOT NULL AND o.TargetTableName <> ''
), r AS (
  SELECT d.*, s.SourceType,
         TRY_CAST(trim(d.LoadFrequency) AS DOUBLE) AS freq,
         CASE WHEN ends_with(d.LastRunTimeStamp, 'Z')
              THEN try_strptime(left(d.LastRunTimeStamp, length(d.LastRunTimeStamp) - 1) || '+0000',
                                '%Y-%m-%dT%H:%M:%S%z') END AS last_run
  FROM d JOIN source_system s ON d.SourceSystemCode = s.SourceSystemCode
), objs AS (
  SELECT SourceSystemCode, SourceSchemaName, TargetTableName, SourceType,
         lower(concat_ws('_', SourceSystemCode, CASE WHEN trim(SourceSchemaName) <> '' THEN SourceSchemaName END,
                         TargetTableName)) AS target_table,
         CASE WHEN SourceFileName IS NOT NULL AND SourceFileName <> '' THEN SourceFileName
              ELSE TargetTableName || '.' || SourceProcessType END AS file_name,
         DeltaHandle
  FROM r
  WHERE freq IS NOT NULL AND freq > 0
    AND (last_run IS NULL
         OR (epoch_us(TIMESTAMPTZ '2024-12-31 13:05:00+00') - epoch_us(last_run)) / 3600000000.0 > freq)
), m AS (SELECT coalesce(max(Log_ID), 0) + 1 AS master FROM run_event),
k AS (
  SELECT *, row_number() OVER (ORDER BY SourceSystemCode NULLS FIRST, SourceSchemaName NULLS FIRST,
                                        TargetTableName NULLS FIRST) - 1 AS k
  FROM objs
)
SELECT k.SourceSystemCode, k.SourceSchemaName, k.TargetTableName, k.SourceType, k.target_table, k.file_name,
       k.DeltaHandle, m.master AS master_log_id, m.master + 1 + 3 * k.k AS object_log_id,
       m.master + 2 + 3 * k.k AS extract_log_id, m.master + 3 + 3 * k.k AS load_log_id
FROM k, m
