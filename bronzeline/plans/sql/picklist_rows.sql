-- Picklist values, one row per controlling value each is valid for.
WITH p AS (
  SELECT page_id, endpoint_type,
         CASE WHEN endpoint_type = 'ui-api' THEN json_extract(body, '$.values[*]')
              ELSE json_extract(body, '$.records[*]') END AS elems
  FROM api_page WHERE http_status = 200 AND endpoint_type = 'ui-api'
), e AS (
  SELECT page_id, endpoint_type, generate_subscripts(elems, 1) - 1 AS pos, unnest(elems) AS e FROM p
), v AS (
  SELECT page_id, pos, json_extract_string(e, '$.label') AS label, json_extract_string(e, '$.value') AS value,
         CAST(json_extract(e, '$.validFor[*]') AS BIGINT[]) AS vf
  FROM e
)
SELECT page_id, CAST(pos AS INTEGER) AS pos, label, value,
       unnest(CASE WHEN vf IS NULL OR len(vf) = 0 THEN [NULL::BIGINT] ELSE vf END) AS validFor
FROM v
