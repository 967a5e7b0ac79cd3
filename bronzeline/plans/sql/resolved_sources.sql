-- Catalog rows with the settings of their source system.
SELECT o.SourceSystemCode, o.SessionTag, o.DeltaLoadTimeStampName, o.DeltaHandle, o.LoadFrequency, o.DeltaKeyColumns, o.EndpointType, o.EndpointPath, o.DataPath, o.SourceQuery, o.SourceFileName, o.SourceSchemaName, o.TargetTableName, o.SourceFileFormat, o.SourceProcessType, o.Options, o.LastRunTimeStamp, o.SecondsToWait, o.MaxAttempts, o.cancelPipeline, o.IsCDCEnabled, o.DeltaHighWaterMark, o.IsEnabled,
       s.SourceType, s.RawLakehouseName, s.LandingContainer, s.StagingContainer,
       s.ArchiveContainer, s.QuarantineContainer
FROM source_object o
JOIN source_system s ON o.SourceSystemCode = s.SourceSystemCode
