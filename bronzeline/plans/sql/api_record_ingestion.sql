-- New query records of request chains with no failed page, changed since their object's last run.
WITH q AS (
  SELECT *, max(CASE WHEN page_no = 0 THEN page_id END)
              OVER (PARTITION BY object_name, endpoint_type ORDER BY page_id ROWS UNBOUNDED PRECEDING) AS chain_id
  FROM api_page WHERE endpoint_type = 'query'
), ok AS (
  SELECT object_name, chain_id FROM q WHERE chain_id IS NOT NULL
  GROUP BY object_name, chain_id HAVING bool_and(http_status = 200)
), pages AS (
  SELECT q.* FROM q JOIN ok ON q.object_name = ok.object_name AND q.chain_id = ok.chain_id
  WHERE q.http_status = 200
), e AS (
  SELECT object_name, page_id, unnest(json_extract(body, '$.records[*]')) AS e FROM pages
), runs AS (
  SELECT table_Name, max(coalesce(
         CASE WHEN ends_with(LastRunTimeStamp, 'Z')
              THEN try_strptime(left(LastRunTimeStamp, length(LastRunTimeStamp) - 1) || '+0000', '%Y-%m-%dT%H:%M:%S%z') END,
         try_strptime(LastRunTimeStamp || '+0000', '%Y-%m-%d %H:%M:%S%z'),
         try_strptime(LastRunTimeStamp, '%Y-%m-%dT%H:%M:%S.%g%z'))) AS last_run FROM load_marker GROUP BY table_Name
)
SELECT e.object_name, e.page_id,
       json_extract_string(e, '$.attributes.type') AS attributes_type,
       json_extract_string(e, '$.attributes.url') AS attributes_url,
       json_extract_string(e, '$.Id') AS Id, json_extract_string(e, '$.Name') AS Name,
       json_extract_string(e, '$.SystemModstamp') AS SystemModstamp,
       json_extract_string(e, '$.Amount') AS Amount,
       json_extract_string(e, '$.Owner.EmployeeNumber') AS Owner_EmployeeNumber,
       json_extract_string(e, '$.Owner.Manager.Name') AS Owner_Manager_Name,
       json_extract_string(e, '$.Account.Name') AS Account_Name,
       json_extract_string(e, '$.Account.BillingAddress.City') AS Account_BillingAddress_City,
       json_extract_string(e, '$.Account.BillingAddress.Country') AS Account_BillingAddress_Country,
       CAST(json_extract(e, '$.Tags') AS VARCHAR) AS Tags,
       json_extract_string(e, '$.ExtraField__c') AS ExtraField__c
FROM e LEFT JOIN runs ON e.object_name = runs.table_Name
WHERE runs.last_run IS NULL
   OR try_strptime(json_extract_string(e, '$.SystemModstamp'), '%Y-%m-%dT%H:%M:%S.%g%z') > runs.last_run
