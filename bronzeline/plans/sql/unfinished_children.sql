-- Per master run: child runs that did not complete.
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
),
masters AS (SELECT DISTINCT Log_ID FROM log WHERE Parent_Log_ID = 0 AND Notebook_Name = 'master_ingestion')
SELECT m.Log_ID AS master_log_id,
       (SELECT count(*) FROM log c WHERE c.Parent_Log_ID = m.Log_ID
          AND (c.Run_Status IS NULL OR c.Run_Status <> 'Completed')) AS unfinished
FROM masters m
