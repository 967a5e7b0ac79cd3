-- Object runs of master runs per day in Sydney and source system, with the rows that their steps wrote to Bronze.
WITH log AS (
WITH opens AS (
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
), details AS (
WITH opens AS (
  SELECT * FROM run_event WHERE event_kind = 'detail_init'
  QUALIFY row_number() OVER (PARTITION BY Notebook_Name, Target_Object_Name, Log_ID ORDER BY event_id) = 1
), upd AS (
  SELECT u.* FROM run_event u
  JOIN opens o ON u.Notebook_Name = o.Notebook_Name AND u.Target_Object_Name = o.Target_Object_Name
              AND u.Log_ID = o.Log_ID AND u.event_id > o.event_id
  WHERE u.event_kind = 'detail_update'
  QUALIFY row_number() OVER (PARTITION BY u.Notebook_Name, u.Target_Object_Name, u.Log_ID
                             ORDER BY u.event_id DESC) = 1
)
SELECT o.Log_ID, o.Data_Movement, o.Notebook_Name, o.Source_Object_Name, o.Target_Object_Name,
       u.Files_Read, u.Files_Written, u.Rows_Read, u.Rows_Affected, u.Rows_Inserted, u.Rows_Updated,
       u.Rows_Deleted,
       o.event_time AS Created_DateTime, coalesce(u.event_time, o.event_time) AS Modified_DateTime
FROM opens o LEFT JOIN upd u
  ON o.Notebook_Name = u.Notebook_Name AND o.Target_Object_Name = u.Target_Object_Name AND o.Log_ID = u.Log_ID
), objects AS (
  SELECT *, CAST(timezone('Australia/Sydney', Run_Start_DateTime::TIMESTAMPTZ) AS DATE) AS load_day FROM log
  WHERE Parent_Log_ID IN (SELECT Log_ID FROM log WHERE Parent_Log_ID = 0 AND Notebook_Name = 'master_ingestion')
), written AS (
  SELECT o.load_day, o.Source_System_Code, sum(d.Rows_Inserted) AS i, sum(d.Rows_Updated) AS u, sum(d.Rows_Deleted) AS x
  FROM details d JOIN log s ON d.Notebook_Name = s.Notebook_Name AND d.Log_ID = s.Log_ID JOIN objects o ON s.Parent_Log_ID = o.Log_ID
  WHERE d.Data_Movement = 'Landing to Bronze'
  GROUP BY ALL
), runs AS (
  SELECT load_day, Source_System_Code, count(*) AS object_runs, count(*) FILTER (Run_Status = 'Completed') AS completed,
         count(*) FILTER (Run_Status = 'InProgress') AS unfinished, count(*) FILTER (Run_Status NOT IN ('Completed', 'InProgress')) AS failed,
         coalesce(sum(epoch_us(Run_End_DateTime) - epoch_us(Run_Start_DateTime)), 0) / 1000000.0 AS busy
  FROM objects GROUP BY ALL
)
SELECT r.load_day, r.Source_System_Code, object_runs, completed, unfinished, failed,
       CAST(coalesce(i, 0) AS BIGINT) AS rows_inserted, CAST(coalesce(u, 0) AS BIGINT) AS rows_updated, CAST(coalesce(x, 0) AS BIGINT) AS rows_deleted, busy AS busy_seconds
FROM runs r LEFT JOIN written w ON r.load_day = w.load_day AND r.Source_System_Code IS NOT DISTINCT FROM w.Source_System_Code
