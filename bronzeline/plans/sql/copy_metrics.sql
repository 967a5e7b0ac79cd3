-- Copy counters of each pipeline run's latest eligible copy activity around 2024-07-01.
WITH e AS (
  SELECT * FROM copy_activity
  WHERE activity_name = 'Copy Source to Target'
    AND updated_at >= TIMESTAMPTZ '2024-06-26 00:00:00+00' AND updated_at <= TIMESTAMPTZ '2024-07-03 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY pipeline_run_id ORDER BY activity_start DESC, activity_run_id DESC) = 1
), runs AS (SELECT DISTINCT pipeline_run_id FROM copy_activity),
c AS (
  SELECT r.pipeline_run_id, e.activity_run_id, e.activity_run_id IS NOT NULL AS has,
         coalesce(e.output.dataRead, 0) AS dr, coalesce(e.output.dataWritten, 0) AS dw,
         coalesce(e.output.filesRead, 0) AS fr, coalesce(e.output.filesWritten, 0) AS fw,
         coalesce(e.output.rowsRead, 0) AS rr, coalesce(e.output.rowsWritten, 0) AS rw
  FROM runs r LEFT JOIN e ON r.pipeline_run_id = e.pipeline_run_id
)
SELECT pipeline_run_id, activity_run_id,
       CASE WHEN has THEN dr END AS dataRead, CASE WHEN has THEN dw END AS dataWritten,
       CASE WHEN has THEN fr END AS filesRead, CASE WHEN has THEN fw END AS filesWritten,
       CASE WHEN has THEN (CASE WHEN rr = 0 THEN dr ELSE rr END) END AS rowsRead,
       CASE WHEN has THEN (CASE WHEN rw = 0 THEN dw ELSE rw END) END AS rowsWritten,
       CASE WHEN has THEN (rr = 0 OR rw = 0) END AS rows_from_volume
FROM c
