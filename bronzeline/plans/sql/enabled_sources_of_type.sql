-- Enabled relational objects (exact type match).
SELECT o.SourceSystemCode, o.SourceSchemaName, o.TargetTableName, s.SourceType, o.IsEnabled
FROM source_object o
JOIN source_system s ON o.SourceSystemCode = s.SourceSystemCode
WHERE s.SourceType IN ('OnPremSQL') AND o.IsEnabled = 'Y'
