-- Files that hold the same rows as an earlier one.
WITH files AS (
  SELECT landing_file, count(*) AS rows, min(landed_at) AS arrived_at,
         list(CAST([Id, AccountId, Name, StageName, Amount, Expected_Revenue, Probability_Pct, CloseDate, CurrencyIsoCode, Market_Segment, IsConfidential, Owner_EmployeeNumber, Gross_Fee_AUD, Description, SystemModstamp, IsDeleted] AS VARCHAR) ORDER BY CAST([Id, AccountId, Name, StageName, Amount, Expected_Revenue, Probability_Pct, CloseDate, CurrencyIsoCode, Market_Segment, IsConfidential, Owner_EmployeeNumber, Gross_Fee_AUD, Description, SystemModstamp, IsDeleted] AS VARCHAR)) AS content
  FROM landing_opportunity GROUP BY landing_file
), ranked AS (
  SELECT *, first_value(landing_file) OVER (PARTITION BY content ORDER BY arrived_at, landing_file) AS original_file FROM files
)
SELECT landing_file, original_file, rows, arrived_at FROM ranked WHERE landing_file <> original_file
