-- Objects due for loading at 2024-12-31 13:05 UTC, relational systems only.
WITH r AS (
  SELECT o.SourceSystemCode, o.SourceSchemaName, o.TargetTableName, s.SourceType,
         TRY_CAST(trim(o.LoadFrequency) AS DOUBLE) AS freq,
         CASE WHEN ends_with(o.LastRunTimeStamp, 'Z')
              THEN try_strptime(left(o.LastRunTimeStamp, length(o.LastRunTimeStamp) - 1) || '+0000',
                                '%Y-%m-%dT%H:%M:%S%z') END AS last_run
  FROM source_object o JOIN source_system s ON o.SourceSystemCode = s.SourceSystemCode
)
SELECT SourceSystemCode, SourceSchemaName, TargetTableName,
       coalesce(lower(trim(SourceType)) = 'onpremsql' AND freq IS NOT NULL AND freq > 0
                AND (last_run IS NULL
                     OR (epoch_us(TIMESTAMPTZ '2024-12-31 13:05:00+00') - epoch_us(last_run)) / 3600000000.0 > freq),
                false) AS LoadSource
FROM r
