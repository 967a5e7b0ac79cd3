-- Typed Silver opportunity rows with the names of columns that failed to convert.
WITH s AS (
  SELECT t.*, l.Amount, l.Expected_Revenue, l.Probability_Pct, l.CloseDate AS raw_close,
         l.IsConfidential AS raw_conf, l.IsDeleted AS raw_del, l.Id AS raw_id
  FROM (SELECT landing_file, landing_row, Id AS OpportunityId, AccountId,
       TRY_CAST(round(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN regexp_replace(Amount, '^\s+|\s+$', '', 'g') END AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) AS OpportunityAmount,
       TRY_CAST(round(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(Expected_Revenue, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN regexp_replace(Expected_Revenue, '^\s+|\s+$', '', 'g') END AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) AS ExpectedRevenue,
       TRY_CAST(round(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(Probability_Pct, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN regexp_replace(Probability_Pct, '^\s+|\s+$', '', 'g') END AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)) AS Probability,
       CASE WHEN regexp_full_match(CloseDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(CloseDate, '%Y-%m-%d') AS DATE) END AS CloseDate,
       CASE WHEN lower(trim(IsConfidential)) IN ('true','t','yes','y','1') THEN true WHEN lower(trim(IsConfidential)) IN ('false','f','no','n','0') THEN false END AS IsConfidential,
       CurrencyIsoCode AS CurrencyCode, StageName, Market_Segment AS MarketSegmentCode,
       CASE WHEN lower(trim(IsDeleted)) IN ('true','t','yes','y','1') THEN true WHEN lower(trim(IsDeleted)) IN ('false','f','no','n','0') THEN false END AS IsDeleted
FROM landing_opportunity) t
  JOIN landing_opportunity l ON t.landing_file = l.landing_file AND t.landing_row = l.landing_row
)
SELECT landing_file, landing_row, OpportunityId, AccountId, OpportunityAmount, ExpectedRevenue, Probability,
       CloseDate, IsConfidential, CurrencyCode, StageName, MarketSegmentCode, IsDeleted,
       list_filter([
         CASE WHEN raw_id IS NULL THEN 'OpportunityId' END,
         CASE WHEN Amount IS NOT NULL AND OpportunityAmount IS NULL THEN 'OpportunityAmount' END,
         CASE WHEN Expected_Revenue IS NOT NULL AND ExpectedRevenue IS NULL THEN 'ExpectedRevenue' END,
         CASE WHEN Probability_Pct IS NOT NULL AND Probability IS NULL THEN 'Probability' END,
         CASE WHEN raw_close IS NOT NULL AND CloseDate IS NULL THEN 'CloseDate' END,
         CASE WHEN raw_conf IS NOT NULL AND IsConfidential IS NULL THEN 'IsConfidential' END,
         CASE WHEN raw_del IS NOT NULL AND IsDeleted IS NULL THEN 'IsDeleted' END
       ], lambda x: x IS NOT NULL) AS _rejects
FROM s
