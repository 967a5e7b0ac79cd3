-- Each picklist object's rows from its latest successful page with a non-empty values array.
WITH ui AS (
  SELECT * FROM api_page
  WHERE http_status = 200 AND endpoint_type = 'ui-api' AND len(json_extract(body, '$.values[*]')) > 0
), latest AS (
  SELECT * FROM ui QUALIFY row_number() OVER (PARTITION BY object_name ORDER BY fetched_at DESC, page_id DESC) = 1
), e AS (
  SELECT object_name, page_id, generate_subscripts(elems, 1) - 1 AS pos, unnest(elems) AS e
  FROM (SELECT object_name, page_id, json_extract(body, '$.values[*]') AS elems FROM latest)
), v AS (
  SELECT object_name, page_id, pos, json_extract_string(e, '$.label') AS label,
         json_extract_string(e, '$.value') AS value, CAST(json_extract(e, '$.validFor[*]') AS BIGINT[]) AS vf
  FROM e
)
SELECT object_name, page_id, CAST(pos AS INTEGER) AS pos, label, value,
       unnest(CASE WHEN vf IS NULL OR len(vf) = 0 THEN [NULL::BIGINT] ELSE vf END) AS validFor
FROM v
