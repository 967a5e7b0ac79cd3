-- Per system: objects in error, change capture without a key.
SELECT SourceSystemCode,
       count(*) FILTER (WHERE IsEnabled = 'E') AS objects_in_error,
       count(*) FILTER (WHERE IsCDCEnabled = 'Y' AND (DeltaKeyColumns IS NULL OR trim(DeltaKeyColumns) = ''))
         AS cdc_without_key
FROM (SELECT DISTINCT * FROM source_object)
GROUP BY SourceSystemCode
