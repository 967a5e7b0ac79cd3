-- Per catalog object: runs, latest status and start, last successful start, failures since.
-- System and table are read from the recorded parameters (JSON or Python-literal text; object names hold no quotes).
WITH log AS (WITH opens AS (
  SELECT * FROM run_event WHERE event_kind = 'log_init'
  QUALIFY row_number() OVER (PARTITION BY Notebook_Name, Log_ID ORDER BY event_id) = 1
), upd AS (
  SELECT u.* FROM run_event u
  JOIN opens o ON u.Notebook_Name = o.Notebook_Name AND u.Log_ID = o.Log_ID AND u.event_id > o.event_id
  WHERE u.event_kind = 'log_update'
  QUALIFY row_number() OVER (PARTITION BY u.Notebook_Name, u.Log_ID ORDER BY u.event_id DESC) = 1
)
SELECT o.Log_ID,
       coalesce(TRY_CAST(trim(o.Parent_Log_ID) AS BIGINT), 0) AS Parent_Log_ID,
       o.Source_System_Code, o.Notebook_Name,
       o.event_time AS Run_Start_DateTime, u.event_time AS Run_End_DateTime,
       coalesce(u.Run_Status, 'InProgress') AS Run_Status,
       CASE WHEN u.event_id IS NULL THEN 'Initialised'
            ELSE coalesce(CASE WHEN u.Error_Message IS NOT NULL AND u.Error_Message <> ''
                               THEN replace(u.Error_Message, '''', '') END,
                          u.Run_Message, 'Initialised') END AS Run_Message,
       o.event_time AS Created_DateTime, coalesce(u.event_time, o.event_time) AS Modified_DateTime
FROM opens o LEFT JOIN upd u ON o.Notebook_Name = u.Notebook_Name AND o.Log_ID = u.Log_ID
), params AS (
  SELECT Log_ID, coalesce(nullif(regexp_extract(ExecutionParameters, '"varSourceSystem": "([^"]*)"', 1), ''),
                  nullif(regexp_extract(ExecutionParameters, '''varSourceSystem'': ''([^'']*)''', 1), '')) AS SourceSystemCode, coalesce(nullif(regexp_extract(ExecutionParameters, '"varTable": "([^"]*)"', 1), ''),
                  nullif(regexp_extract(ExecutionParameters, '''varTable'': ''([^'']*)''', 1), '')) AS TargetTableName
  FROM run_event WHERE event_kind = 'param_insert'
), masters AS (
  SELECT DISTINCT Log_ID FROM log WHERE Parent_Log_ID = 0 AND Notebook_Name = 'master_ingestion'
), runs AS (
  SELECT l.Log_ID, l.Run_Status, l.Run_Start_DateTime, p.SourceSystemCode, p.TargetTableName
  FROM log l JOIN masters m ON l.Parent_Log_ID = m.Log_ID JOIN params p ON l.Log_ID = p.Log_ID
), last_ok AS (
  SELECT SourceSystemCode, TargetTableName, Run_Start_DateTime AS ok_start, Log_ID AS ok_id FROM runs
  WHERE Run_Status = 'Completed'
  QUALIFY row_number() OVER (PARTITION BY SourceSystemCode, TargetTableName
                             ORDER BY Run_Start_DateTime DESC, Log_ID DESC) = 1
), last_run AS (
  SELECT SourceSystemCode, TargetTableName, Run_Status AS last_status FROM runs
  QUALIFY row_number() OVER (PARTITION BY SourceSystemCode, TargetTableName
                             ORDER BY Run_Start_DateTime DESC, Log_ID DESC) = 1
), counts AS (
  SELECT r.SourceSystemCode, r.TargetTableName, count(*) AS runs, max(r.Run_Start_DateTime) AS last_run_start,
         count(*) FILTER (WHERE r.Run_Status <> 'Completed'
                          AND (o.ok_start IS NULL OR r.Run_Start_DateTime > o.ok_start
                               OR (r.Run_Start_DateTime = o.ok_start AND r.Log_ID > o.ok_id))) AS failures
  FROM runs r LEFT JOIN last_ok o
    ON r.SourceSystemCode = o.SourceSystemCode AND r.TargetTableName = o.TargetTableName
  GROUP BY r.SourceSystemCode, r.TargetTableName
)
SELECT c.SourceSystemCode, c.TargetTableName, c.runs, l.last_status, c.last_run_start,
       o.ok_start AS last_success_start, c.failures AS failures_since_success
FROM counts c
JOIN last_run l ON c.SourceSystemCode = l.SourceSystemCode AND c.TargetTableName = l.TargetTableName
LEFT JOIN last_ok o ON c.SourceSystemCode = o.SourceSystemCode AND c.TargetTableName = o.TargetTableName
