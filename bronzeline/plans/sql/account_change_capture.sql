-- First change-capture load of the account table (stored mark 0).
WITH net AS (
  SELECT account_id, max(SYS_CHANGE_VERSION) AS SYS_CHANGE_VERSION,
         CASE WHEN arg_max(SYS_CHANGE_OPERATION, SYS_CHANGE_VERSION) = 'D' THEN 'D'
              WHEN arg_min(SYS_CHANGE_OPERATION, SYS_CHANGE_VERSION) = 'I' THEN 'I'
              ELSE 'U' END AS SYS_CHANGE_OPERATION
  FROM (SELECT DISTINCT * FROM account_change WHERE SYS_CHANGE_VERSION > 0)
  GROUP BY account_id
)
SELECT n.account_id, c.account_number, c.name, c.billing_country, c.parent_id, c.registration_date,
       c.is_deleted, c.credit_limit, c.modified_at, n.SYS_CHANGE_OPERATION, n.SYS_CHANGE_VERSION,
       TIMESTAMPTZ '2024-12-31 13:05:00+00' AS meta_ExtractedDate
FROM account_current c RIGHT JOIN net n ON c.account_id = n.account_id
