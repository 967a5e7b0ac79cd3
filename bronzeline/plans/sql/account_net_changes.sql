-- Net change per account since version 0.
WITH net AS (
  SELECT account_id, max(SYS_CHANGE_VERSION) AS SYS_CHANGE_VERSION,
         CASE WHEN arg_max(SYS_CHANGE_OPERATION, SYS_CHANGE_VERSION) = 'D' THEN 'D'
              WHEN arg_min(SYS_CHANGE_OPERATION, SYS_CHANGE_VERSION) = 'I' THEN 'I'
              ELSE 'U' END AS SYS_CHANGE_OPERATION
  FROM (SELECT DISTINCT * FROM account_change WHERE SYS_CHANGE_VERSION > 0)
  GROUP BY account_id
)
SELECT account_id, SYS_CHANGE_VERSION, SYS_CHANGE_OPERATION FROM net
