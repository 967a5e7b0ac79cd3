-- One row per element under each successful page's data key, with the element's id.
WITH p AS (
  SELECT page_id, endpoint_type,
         CASE WHEN endpoint_type = 'ui-api' THEN json_extract(body, '$.values[*]')
              ELSE json_extract(body, '$.records[*]') END AS elems
  FROM api_page WHERE http_status = 200
), e AS (
  SELECT page_id, endpoint_type, generate_subscripts(elems, 1) - 1 AS pos, unnest(elems) AS e FROM p
)
SELECT page_id, CAST(pos AS INTEGER) AS pos,
       CASE endpoint_type WHEN 'query' THEN json_extract_string(e, '$.Id')
                          WHEN 'tooling' THEN json_extract_string(e, '$.FullName')
                          WHEN 'ui-api' THEN json_extract_string(e, '$.value') END AS record_id
FROM e
