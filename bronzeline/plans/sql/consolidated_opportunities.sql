-- The latest version of every opportunity, typed.
WITH timed AS (
  SELECT *, coalesce(
         CASE WHEN ends_with(SystemModstamp, 'Z')
              THEN try_strptime(left(SystemModstamp, length(SystemModstamp) - 1) || '+0000', '%Y-%m-%dT%H:%M:%S%z') END,
         try_strptime(SystemModstamp || '+0000', '%Y-%m-%d %H:%M:%S%z'),
         try_strptime(SystemModstamp, '%Y-%m-%dT%H:%M:%S.%g%z')) AS ModifiedAt
  FROM landing_opportunity
), latest AS (
  SELECT * FROM timed
  QUALIFY row_number() OVER (PARTITION BY Id ORDER BY ModifiedAt DESC NULLS LAST, landed_at DESC, landing_file DESC, landing_row DESC) = 1
), numbers AS (
  SELECT *,
    regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS a, regexp_replace(Expected_Revenue, '^\s+|\s+$', '', 'g') AS e,
    regexp_replace(Probability_Pct, '^\s+|\s+$', '', 'g') AS p
  FROM latest
)
SELECT Id AS OpportunityId, AccountId,
       TRY_CAST(round(TRY_CAST(CASE WHEN regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?') THEN a END AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)),
       TRY_CAST(round(TRY_CAST(CASE WHEN regexp_full_match(e, '[+-]?[0-9]+(\.[0-9]+)?') THEN e END AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)),
       TRY_CAST(round(TRY_CAST(CASE WHEN regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]+)?') THEN p END AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)),
       CASE WHEN regexp_full_match(CloseDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(CloseDate, '%Y-%m-%d') AS DATE) END,
       CASE WHEN lower(trim(IsConfidential)) IN ('true','t','yes','y','1') THEN true WHEN lower(trim(IsConfidential)) IN ('false','f','no','n','0') THEN false END,
       CurrencyIsoCode, StageName, Market_Segment,
       CASE WHEN lower(trim(IsDeleted)) IN ('true','t','yes','y','1') THEN true WHEN lower(trim(IsDeleted)) IN ('false','f','no','n','0') THEN false END,
       ModifiedAt
FROM numbers
