-- Picklist label and value as key-value rows under the constant id A.
WITH p AS (
  SELECT page_id, endpoint_type,
         CASE WHEN endpoint_type = 'ui-api' THEN json_extract(body, '$.values[*]')
              ELSE json_extract(body, '$.records[*]') END AS elems
  FROM api_page WHERE http_status = 200 AND endpoint_type = 'ui-api'
), e AS (
  SELECT page_id, endpoint_type, generate_subscripts(elems, 1) - 1 AS pos, unnest(elems) AS e FROM p
), v AS (
  SELECT json_extract_string(e, '$.label') AS label, json_extract_string(e, '$.value') AS value FROM e
)
SELECT '-1' AS A, 'A' AS key, '-1' AS val FROM v
UNION ALL SELECT '-1', 'label', label FROM v
UNION ALL SELECT '-1', 'value', value FROM v
