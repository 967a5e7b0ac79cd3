-- The catalog with each object's last run taken from the latest marker of its table.
WITH lr AS (
  SELECT table_Name, max(coalesce(
         CASE WHEN ends_with(LastRunTimeStamp, 'Z')
              THEN try_strptime(left(LastRunTimeStamp, length(LastRunTimeStamp) - 1) || '+0000', '%Y-%m-%dT%H:%M:%S%z') END,
         try_strptime(LastRunTimeStamp || '+0000', '%Y-%m-%d %H:%M:%S%z'),
         try_strptime(LastRunTimeStamp, '%Y-%m-%dT%H:%M:%S.%g%z'))) AS last_run
  FROM load_marker GROUP BY table_Name
)
SELECT o.SourceSystemCode, o.SessionTag, o.DeltaLoadTimeStampName, o.DeltaHandle, o.LoadFrequency, o.DeltaKeyColumns, o.EndpointType, o.EndpointPath, o.DataPath, o.SourceQuery, o.SourceFileName, o.SourceSchemaName, o.TargetTableName, o.SourceFileFormat, o.SourceProcessType, o.Options, CASE WHEN lr.last_run IS NOT NULL THEN strftime(lr.last_run AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') ELSE o.LastRunTimeStamp END AS LastRunTimeStamp, o.SecondsToWait, o.MaxAttempts, o.cancelPipeline, o.IsCDCEnabled, o.DeltaHighWaterMark, o.IsEnabled
FROM source_object o LEFT JOIN lr ON o.TargetTableName = lr.table_Name
