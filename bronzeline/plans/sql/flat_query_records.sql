-- Query records of successful pages flattened to text columns.
WITH p AS (
  SELECT page_id, endpoint_type,
         CASE WHEN endpoint_type = 'ui-api' THEN json_extract(body, '$.values[*]')
              ELSE json_extract(body, '$.records[*]') END AS elems
  FROM api_page WHERE http_status = 200 AND endpoint_type = 'query'
), e AS (
  SELECT page_id, endpoint_type, generate_subscripts(elems, 1) - 1 AS pos, unnest(elems) AS e FROM p
)
SELECT page_id, CAST(pos AS INTEGER) AS pos,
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
FROM e
