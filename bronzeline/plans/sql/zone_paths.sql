-- Zone folders per object for a load at 2024-12-31 13:05 UTC (Sydney minute).
WITH objs AS (
  SELECT DISTINCT SourceSystemCode, SourceSchemaName, TargetTableName FROM source_object
  WHERE TargetTableName IS NOT NULL AND TargetTableName <> ''
), m AS (
  SELECT strftime(TIMESTAMPTZ '2024-12-31 13:05:00+00' AT TIME ZONE 'Australia/Sydney', '%Y/%m/%d/%H/%M') AS minute
)
SELECT o.SourceSystemCode, o.SourceSchemaName, o.TargetTableName,
       s.LandingContainer || '/' || o.SourceSystemCode || '/' || o.TargetTableName AS landing_path,
       s.StagingContainer || '/' || o.SourceSystemCode || '/' || o.TargetTableName || '/' || m.minute AS staging_path,
       s.ArchiveContainer || '/' || o.SourceSystemCode || '/' || o.TargetTableName || '/' || m.minute AS archive_path,
       s.QuarantineContainer || '/' || o.SourceSystemCode || '/' || o.TargetTableName || '/' || m.minute AS quarantine_path
FROM objs o JOIN source_system s ON o.SourceSystemCode = s.SourceSystemCode, m
