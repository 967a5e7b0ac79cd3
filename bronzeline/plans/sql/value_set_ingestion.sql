-- Landed allowed values of every tooling object, with the object name.
WITH p AS (
  SELECT page_id, endpoint_type, object_name,
         CASE WHEN endpoint_type = 'ui-api' THEN json_extract(body, '$.values[*]')
              ELSE json_extract(body, '$.records[*]') END AS elems
  FROM api_page WHERE http_status = 200 AND endpoint_type = 'tooling'
), e AS (
  SELECT page_id, endpoint_type, object_name, generate_subscripts(elems, 1) - 1 AS pos, unnest(elems) AS e FROM p
), v AS (
  SELECT object_name, page_id, json_extract_string(e, '$.FullName') AS FullName,
         json_extract_string(e, '$.MasterLabel') AS MasterLabel,
         unnest(json_extract(e, '$.Metadata.customValue[*]')) AS cv
  FROM e
)
SELECT object_name, page_id, FullName, MasterLabel, json_extract_string(cv, '$.valueName') AS valueName,
       json_extract_string(cv, '$.label') AS label,
       CASE lower(json_extract_string(cv, '$.isActive')) WHEN 'true' THEN 'true' WHEN 'false' THEN 'false' END
         AS isActive,
       json_extract_string(cv, '$.default') AS default
FROM v
