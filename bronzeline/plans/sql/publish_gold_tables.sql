-- Every landed entity row in the Gold tables that it feeds, with the columns that failed to convert.
WITH typed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(RegistrationDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(try_strptime(RegistrationDate, '%Y-%m-%d') AS DATE) END AS RegistrationDate,
    TRY_CAST(round(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(CorruptionPerceptionIndex, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN regexp_replace(CorruptionPerceptionIndex, '^\s+|\s+$', '', 'g') END AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) AS CorruptionPerceptionIndex,
    CASE WHEN lower(trim(IsStrategicRelationship)) IN ('true','t','yes','y','1') THEN true WHEN lower(trim(IsStrategicRelationship)) IN ('false','f','no','n','0') THEN false END AS IsStrategicRelationship,
    CASE WHEN lower(trim(IsDeleted)) IN ('true','t','yes','y','1') THEN true WHEN lower(trim(IsDeleted)) IN ('false','f','no','n','0') THEN false END AS IsDeleted,
    TRY_CAST(round(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(Fee, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN regexp_replace(Fee, '^\s+|\s+$', '', 'g') END AS DECIMAL(38,18)), 2) AS DECIMAL(5,2)) AS Fee),
    RegistrationDate AS raw_date, CorruptionPerceptionIndex AS raw_index, IsStrategicRelationship AS raw_strategic,
    IsDeleted AS raw_deleted, Fee AS raw_fee
  FROM landing_entity
), gold AS (
  SELECT entity_row, 'client' AS gold_table, AccountId, AccountNumber, Name, BillingCountry, ParentId, RegistrationDate,
         CorruptionPerceptionIndex, IsStrategicRelationship, IsDeleted,
         list_filter([CASE WHEN raw_date IS NOT NULL AND RegistrationDate IS NULL THEN 'RegistrationDate' END,
                      CASE WHEN raw_index IS NOT NULL AND CorruptionPerceptionIndex IS NULL THEN 'CorruptionPerceptionIndex' END,
                      CASE WHEN raw_strategic IS NOT NULL AND IsStrategicRelationship IS NULL THEN 'IsStrategicRelationship' END,
                      CASE WHEN raw_deleted IS NOT NULL AND IsDeleted IS NULL THEN 'IsDeleted' END], lambda x: x IS NOT NULL) AS _rejects
  FROM typed WHERE entity = 'account'
  UNION ALL BY NAME
  SELECT entity_row, 'fundingclient' AS gold_table, AccountId AS FundingClientID, AccountNumber AS FundingAccountNumber,
         Name AS FundingClientName, []::VARCHAR[] AS _rejects
  FROM typed WHERE entity = 'account'
  UNION ALL BY NAME
  SELECT entity_row, 'clienttype' AS gold_table, ClientTypeCode, ClientTypeName, []::VARCHAR[] AS _rejects FROM typed WHERE entity = 'clienttype'
  UNION ALL BY NAME
  SELECT entity_row, 'company' AS gold_table, CompanyID, CompanyCode, CompanyName, []::VARCHAR[] AS _rejects FROM typed WHERE entity = 'company'
  UNION ALL BY NAME
  SELECT entity_row, 'region' AS gold_table, RegionID, RegionCode, RegionName, CurrencyCode, []::VARCHAR[] AS _rejects FROM typed WHERE entity = 'region'
  UNION ALL BY NAME
  SELECT entity_row, 'marketsegment' AS gold_table, MarketSegmentCode, MarketSegment, MarketSubSegment, []::VARCHAR[] AS _rejects FROM typed WHERE entity = 'marketsegment'
  UNION ALL BY NAME
  SELECT entity_row, 'serviceline' AS gold_table, ServiceLineID, OpportunityId, ServiceLineCode, ServiceLineName, Fee, CASE WHEN raw_fee IS NOT NULL AND Fee IS NULL THEN ['Fee'] ELSE [] END AS _rejects FROM typed WHERE entity = 'serviceline'
  UNION ALL BY NAME
  SELECT entity_row, 'profilecategory' AS gold_table, ProfileCategoryID, OpportunityId, ProfileCategory, ProfileCategoryLabel, []::VARCHAR[] AS _rejects FROM typed WHERE entity = 'profilecategory'
  UNION ALL BY NAME
  SELECT entity_row, 'strategicsubcategory' AS gold_table, CategoryID, OpportunityId, Category, Subcategory, []::VARCHAR[] AS _rejects FROM typed WHERE entity = 'strategicsubcategory'
)
SELECT entity_row, gold_table, AccountId, AccountNumber, Name, BillingCountry, ParentId, RegistrationDate, CorruptionPerceptionIndex, IsStrategicRelationship, IsDeleted, FundingClientID, FundingAccountNumber, FundingClientName, ClientTypeCode, ClientTypeName, CompanyID, CompanyCode, CompanyName, RegionID, RegionCode, RegionName, CurrencyCode, MarketSegmentCode, MarketSegment, MarketSubSegment, ServiceLineID, OpportunityId, ServiceLineCode, ServiceLineName, Fee, ProfileCategoryID, ProfileCategory, ProfileCategoryLabel, CategoryID, Category, Subcategory, _rejects
FROM gold
