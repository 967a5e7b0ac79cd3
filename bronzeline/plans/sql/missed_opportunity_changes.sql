-- Opportunities whose latest change was in none of the loads at 0, 6, 12 and 18 o'clock UTC.
WITH versions AS (
  SELECT Id, coalesce(
         CASE WHEN ends_with(SystemModstamp, 'Z')
              THEN try_strptime(left(SystemModstamp, length(SystemModstamp) - 1) || '+0000', '%Y-%m-%dT%H:%M:%S%z') END,
         try_strptime(SystemModstamp || '+0000', '%Y-%m-%d %H:%M:%S%z'),
         try_strptime(SystemModstamp, '%Y-%m-%dT%H:%M:%S.%g%z')) AS changed,
         to_timestamp(floor(epoch(landed_at) / 21600) * 21600) AS load_before
  FROM landing_opportunity
), marks AS (
  SELECT Id, max(changed) AS latest, max(changed) FILTER (changed > load_before) AS loaded FROM versions WHERE changed IS NOT NULL GROUP BY Id
)
SELECT m.Id AS OpportunityId, latest AS latest_version, loaded AS loaded_version,
       (SELECT count(DISTINCT v.changed) FROM versions v WHERE v.Id = m.Id AND (m.loaded IS NULL OR v.changed > m.loaded)) AS missed_versions
FROM marks m
WHERE loaded IS DISTINCT FROM latest
