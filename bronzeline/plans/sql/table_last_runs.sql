-- Latest parsable run time per table name as stored.
SELECT table_Name, max(coalesce(
         CASE WHEN ends_with(LastRunTimeStamp, 'Z')
              THEN try_strptime(left(LastRunTimeStamp, length(LastRunTimeStamp) - 1) || '+0000', '%Y-%m-%dT%H:%M:%S%z') END,
         try_strptime(LastRunTimeStamp || '+0000', '%Y-%m-%d %H:%M:%S%z'),
         try_strptime(LastRunTimeStamp, '%Y-%m-%dT%H:%M:%S.%g%z'))) AS last_run
FROM load_marker
GROUP BY table_Name
