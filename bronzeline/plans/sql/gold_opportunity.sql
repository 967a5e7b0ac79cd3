-- Gold opportunity rows: Silver columns without the deleted flag.
SELECT OpportunityId, AccountId, OpportunityAmount, ExpectedRevenue, Probability, CloseDate, IsConfidential,
       CurrencyCode, StageName, MarketSegmentCode
FROM (SELECT landing_file, landing_row, Id AS OpportunityId, AccountId,
       TRY_CAST(round(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN regexp_replace(Amount, '^\s+|\s+$', '', 'g') END AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) AS OpportunityAmount,
       TRY_CAST(round(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(Expected_Revenue, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN regexp_replace(Expected_Revenue, '^\s+|\s+$', '', 'g') END AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) AS ExpectedRevenue,
       TRY_CAST(round(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(Probability_Pct, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN regexp_replace(Probability_Pct, '^\s+|\s+$', '', 'g') END AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)) AS Probability,
       CASE WHEN regexp_full_match(CloseDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(CloseDate, '%Y-%m-%d') AS DATE) END AS CloseDate,
       CASE WHEN lower(trim(IsConfidential)) IN ('true','t','yes','y','1') THEN true WHEN lower(trim(IsConfidential)) IN ('false','f','no','n','0') THEN false END AS IsConfidential,
       CurrencyIsoCode AS CurrencyCode, StageName, Market_Segment AS MarketSegmentCode,
       CASE WHEN lower(trim(IsDeleted)) IN ('true','t','yes','y','1') THEN true WHEN lower(trim(IsDeleted)) IN ('false','f','no','n','0') THEN false END AS IsDeleted
FROM landing_opportunity)
