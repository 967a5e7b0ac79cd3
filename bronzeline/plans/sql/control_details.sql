-- Pipeline detail rows: inserted details updated by later commands with the same key.
WITH c AS (
  SELECT command_id, generate_subscripts(cmds, 1) - 1 AS position, unnest(cmds) AS cmd
  FROM (SELECT command_id, json_extract(payload, '$[*]') AS cmds FROM log_command)
), p AS (
  SELECT command_id, position, json_extract(cmd, '$.parameters') AS p,
         CASE WHEN json_type(json_extract(cmd, '$.parameters.Output_Metric')) = 'OBJECT'
              THEN json_extract(cmd, '$.parameters.Output_Metric.value') END AS mv
  FROM c
), q AS (
  SELECT *, CASE WHEN json_type(mv) = 'OBJECT' THEN mv END AS m FROM p
), t AS (
  SELECT *,
    coalesce(
      CASE WHEN ends_with(json_extract_string(m, '$.start'), 'Z') THEN coalesce(
        try_strptime(replace(json_extract_string(m, '$.start'), 'Z', '+0000'), '%Y-%m-%dT%H:%M:%S%z'),
        try_strptime(replace(json_extract_string(m, '$.start'), 'Z', '+0000'), '%Y-%m-%dT%H:%M:%S.%g%z'),
        try_strptime(replace(json_extract_string(m, '$.start'), 'Z', '+0000'), '%Y-%m-%dT%H:%M:%S.%f%z')) END,
      try_strptime(json_extract_string(m, '$.start'), '%Y-%m-%dT%H:%M:%S%z'),
      try_strptime(json_extract_string(m, '$.start'), '%Y-%m-%dT%H:%M:%S.%g%z'),
      try_strptime(json_extract_string(m, '$.start') || '+0000', '%Y-%m-%d %H:%M:%S%z')) AS start_ts,
    coalesce(CAST(trunc(TRY_CAST(trim(json_extract_string(m, '$.duration')) AS DOUBLE)) AS BIGINT), 0) AS secs
  FROM q
), ops AS (
  SELECT command_id, CAST(position AS INTEGER) AS position,
         json_extract_string(p, '$.Log_Operation') AS Log_Operation,
         json_extract_string(p, '$.Source_System_Code') AS Source_System_Code,
         json_extract_string(p, '$.Data_Movement') AS Data_Movement,
         json_extract_string(p, '$.Data_Movement_Stage') AS Data_Movement_Stage,
         json_extract_string(p, '$.Pipeline_Name') AS Pipeline_Name,
         json_extract_string(p, '$.Pipeline_Run_ID') AS Pipeline_Run_ID,
         TRY_CAST(trim(json_extract_string(p, '$.Log_ID')) AS BIGINT) AS Log_ID,
         TRY_CAST(trim(json_extract_string(p, '$.Log_Detail_ID')) AS BIGINT) AS Log_Detail_ID,
         coalesce(CASE WHEN trim(json_extract_string(p, '$.Source_Object_Name')) <> ''
                       THEN json_extract_string(p, '$.Source_Object_Name') END,
                  CASE WHEN trim(json_extract_string(m, '$.Source_Object_Name')) <> ''
                       THEN json_extract_string(m, '$.Source_Object_Name') END,
                  json_extract_string(p, '$.Source_Object_Name')) AS Source_Object_Name,
         coalesce(CASE WHEN trim(json_extract_string(p, '$.Target_Object_Name')) <> ''
                       THEN json_extract_string(p, '$.Target_Object_Name') END,
                  CASE WHEN trim(json_extract_string(m, '$.Target_Object_Name')) <> ''
                       THEN json_extract_string(m, '$.Target_Object_Name') END,
                  json_extract_string(p, '$.Target_Object_Name')) AS Target_Object_Name,
         CASE WHEN m IS NOT NULL THEN coalesce(TRY_CAST(trim(json_extract_string(m, '$.rowsInserted')) AS BIGINT), 0) END AS Output_Metric_rowsInserted,
         CASE WHEN m IS NOT NULL THEN coalesce(TRY_CAST(trim(json_extract_string(m, '$.rowsUpdated')) AS BIGINT), 0) END AS Output_Metric_rowsUpdated,
         CASE WHEN m IS NOT NULL THEN coalesce(TRY_CAST(trim(json_extract_string(m, '$.rowsDeleted')) AS BIGINT), 0) END AS Output_Metric_rowsDeleted,
         CASE WHEN m IS NOT NULL THEN coalesce(TRY_CAST(trim(json_extract_string(m, '$.rowsAffected')) AS BIGINT), 0) END AS Output_Metric_rowsAffected,
         CASE WHEN m IS NOT NULL THEN coalesce(TRY_CAST(trim(json_extract_string(m, '$.filesRead')) AS BIGINT), 0) END AS Output_Metric_filesRead,
         CASE WHEN m IS NOT NULL THEN coalesce(TRY_CAST(trim(json_extract_string(m, '$.filesWritten')) AS BIGINT), 0) END AS Output_Metric_filesWritten,
         json_extract_string(m, '$.status') AS Output_Metric_status,
         json_extract_string(m, '$.run_message') AS Output_Metric_run_message,
         CASE WHEN m IS NOT NULL THEN start_ts END AS Run_Start_DateTime,
         CASE WHEN m IS NOT NULL THEN start_ts + to_seconds(secs) END AS Run_End_DateTime
  FROM t
),
ins AS (
  SELECT * FROM ops WHERE Log_Operation IN ('Insert_Log_Details', 'Log_Initialize_Metric')
  QUALIFY row_number() OVER (PARTITION BY Source_System_Code, Log_ID, Log_Detail_ID, Data_Movement_Stage ORDER BY command_id, position) = 1
), upd AS (
  SELECT u.* FROM ops u JOIN ins i ON u.Source_System_Code IS NOT DISTINCT FROM i.Source_System_Code AND u.Log_ID IS NOT DISTINCT FROM i.Log_ID AND u.Log_Detail_ID IS NOT DISTINCT FROM i.Log_Detail_ID AND u.Data_Movement_Stage IS NOT DISTINCT FROM i.Data_Movement_Stage
    AND (u.command_id > i.command_id OR (u.command_id = i.command_id AND u.position > i.position))
  WHERE u.Log_Operation = 'Update_Log_Details'
  QUALIFY row_number() OVER (PARTITION BY u.Source_System_Code, u.Log_ID, u.Log_Detail_ID, u.Data_Movement_Stage ORDER BY u.command_id DESC, u.position DESC) = 1
), w AS (
  SELECT i.Source_System_Code, i.Log_ID, i.Log_Detail_ID, i.Data_Movement_Stage,
         CASE WHEN u.command_id IS NULL THEN i ELSE u END AS w
  FROM ins i LEFT JOIN upd u ON u.Source_System_Code IS NOT DISTINCT FROM i.Source_System_Code AND u.Log_ID IS NOT DISTINCT FROM i.Log_ID AND u.Log_Detail_ID IS NOT DISTINCT FROM i.Log_Detail_ID AND u.Data_Movement_Stage IS NOT DISTINCT FROM i.Data_Movement_Stage
)
SELECT Source_System_Code, Log_ID, Log_Detail_ID, Data_Movement_Stage,
       w.Pipeline_Name, w.Pipeline_Run_ID, w.Data_Movement, w.Source_Object_Name, w.Target_Object_Name,
       w.Output_Metric_status AS Run_Status, w.Output_Metric_run_message AS Run_Message,
       w.Run_Start_DateTime, w.Run_End_DateTime,
       w.Output_Metric_filesRead AS Files_Read, w.Output_Metric_filesWritten AS Files_Written,
       w.Output_Metric_rowsAffected AS Rows_Read, w.Output_Metric_rowsInserted AS Rows_Inserted,
       w.Output_Metric_rowsUpdated AS Rows_Updated, w.Output_Metric_rowsDeleted AS Rows_Deleted
FROM w
