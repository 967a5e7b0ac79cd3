-- Current opportunities per client group and currency.
WITH RECURSIVE clients AS (
  SELECT AccountId, ParentId FROM landing_entity WHERE entity = 'account' AND AccountId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY AccountId ORDER BY landed_at DESC, entity_row DESC) = 1
), ways AS (
  SELECT AccountId AS start, [AccountId] AS way FROM clients
  UNION ALL
  SELECT start, list_append(way, c.ParentId) FROM ways w JOIN clients c ON c.AccountId = w.way[-1] JOIN clients p ON p.AccountId = c.ParentId
  WHERE len(list_distinct(way)) = len(way)
), longest AS (
  SELECT start, way FROM ways QUALIFY row_number() OVER (PARTITION BY start ORDER BY len(way) DESC) = 1
), groups AS (
  SELECT start, CASE WHEN len(list_distinct(way)) = len(way) THEN way[-1]
                     ELSE list_min(way[list_position(way, way[-1]):]) END AS group_id
  FROM longest
), timed AS (
  SELECT *, coalesce(
         CASE WHEN ends_with(SystemModstamp, 'Z')
              THEN try_strptime(left(SystemModstamp, length(SystemModstamp) - 1) || '+0000', '%Y-%m-%dT%H:%M:%S%z') END,
         try_strptime(SystemModstamp || '+0000', '%Y-%m-%d %H:%M:%S%z'),
         try_strptime(SystemModstamp, '%Y-%m-%dT%H:%M:%S.%g%z')) AS modified FROM landing_opportunity
), latest AS (
  SELECT * FROM timed
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY modified DESC NULLS LAST, landed_at DESC, landing_file DESC, landing_row DESC) = 1
)
SELECT coalesce(g.group_id, l.AccountId) AS group_id, upper(trim(CurrencyIsoCode, ' ')) AS currency, count(DISTINCT l.AccountId) AS clients,
       count(*) AS opportunities, CAST(coalesce(sum(TRY_CAST(round(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN regexp_replace(Amount, '^\s+|\s+$', '', 'g') END AS DECIMAL(38,18)), 2) AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS amount
FROM latest l LEFT JOIN groups g ON l.AccountId = g.start
WHERE NOT coalesce(lower(trim(IsDeleted)) IN ('true','t','yes','y','1'), false)
GROUP BY ALL
