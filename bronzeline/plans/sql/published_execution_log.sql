-- Every run below a master run, objects and steps, in the order they started.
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
), objects AS (
  SELECT o.*, o.Parent_Log_ID AS batch FROM log o
  WHERE o.Parent_Log_ID IN (SELECT Log_ID FROM log WHERE Parent_Log_ID = 0 AND Notebook_Name = 'master_ingestion')
), runs AS (
  SELECT * FROM objects
  UNION
  SELECT s.*, o.batch FROM log s JOIN (SELECT DISTINCT Log_ID, batch FROM objects) o ON s.Parent_Log_ID = o.Log_ID
)
SELECT CAST(batch AS VARCHAR) AS batch_id, Log_ID AS log_id, Notebook_Name AS notebook,
       epoch_us(Run_Start_DateTime) / 1000000.0 AS start_time, Run_Status AS status,
       CASE WHEN Run_Status NOT IN ('Completed', 'Succeeded', 'InProgress') THEN Run_Message END AS error,
       (epoch_us(Run_End_DateTime) - epoch_us(Run_Start_DateTime)) / 1000000.0 AS execution_time,
       row_number() OVER (PARTITION BY batch ORDER BY Run_Start_DateTime, Log_ID, Notebook_Name) AS run_order,
       'master_ingestion' AS master_notebook
FROM runs
