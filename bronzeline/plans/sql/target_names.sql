-- Bronze table name and default file name of every catalog row.
SELECT SourceSystemCode, SourceSchemaName, TargetTableName,
       CASE WHEN TargetTableName IS NOT NULL AND TargetTableName <> ''
            THEN lower(concat_ws('_', SourceSystemCode,
                                 CASE WHEN trim(SourceSchemaName) <> '' THEN SourceSchemaName END,
                                 TargetTableName)) END AS target_table,
       CASE WHEN SourceFileName IS NOT NULL AND SourceFileName <> '' THEN SourceFileName
            WHEN TargetTableName IS NOT NULL AND TargetTableName <> ''
            THEN TargetTableName || '.' || SourceProcessType END AS file_name
FROM source_object
