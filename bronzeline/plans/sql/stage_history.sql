-- Stays of opportunities in their sales stages.
WITH timed AS (
  SELECT Id, lower(trim(StageName, ' ')) AS stage, landed_at, landing_file, landing_row, coalesce(
         CASE WHEN ends_with(SystemModstamp, 'Z')
              THEN try_strptime(left(SystemModstamp, length(SystemModstamp) - 1) || '+0000', '%Y-%m-%dT%H:%M:%S%z') END,
         try_strptime(SystemModstamp || '+0000', '%Y-%m-%d %H:%M:%S%z'),
         try_strptime(SystemModstamp, '%Y-%m-%dT%H:%M:%S.%g%z')) AS changed_at
  FROM landing_opportunity
), versions AS (
  SELECT * FROM timed WHERE changed_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id, changed_at ORDER BY landed_at DESC, landing_file DESC, landing_row DESC) = 1
), changes AS (
  SELECT * FROM (
    SELECT *, lag(stage) OVER w AS before, row_number() OVER w AS n FROM versions WINDOW w AS (PARTITION BY Id ORDER BY changed_at)
  ) WHERE n = 1 OR before IS DISTINCT FROM stage
)
SELECT Id AS OpportunityId, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY Id ORDER BY changed_at) AS valid_to, stage
FROM changes
