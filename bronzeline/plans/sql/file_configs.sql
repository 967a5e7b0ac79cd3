-- Catalog settings of every catalog or landed file name; the first match by object key wins.
WITH files AS (
  SELECT SourceFileName AS file_name FROM source_object WHERE SourceFileName IS NOT NULL AND SourceFileName <> ''
  UNION
  SELECT regexp_extract(landing_file, '[^/]*$') FROM landing_opportunity
), first AS (
  SELECT SourceFileName, TargetTableName, DeltaHandle, DeltaKeyColumns, SourceProcessType
  FROM source_object WHERE SourceFileName IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY SourceFileName
                             ORDER BY SourceSystemCode NULLS FIRST, SourceSchemaName NULLS FIRST,
                                      TargetTableName NULLS FIRST) = 1
)
SELECT f.file_name, c.TargetTableName, c.DeltaHandle, c.DeltaKeyColumns, c.SourceProcessType
FROM files f LEFT JOIN first c ON f.file_name = c.SourceFileName
