-- The run detail log from its open and update events.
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
