-- What a table holds after an append, a full reload from May on and an append from September on.
SELECT landing_file, landing_row, Id, AccountId, Name, StageName, Amount, Expected_Revenue, Probability_Pct, CloseDate,
       CurrencyIsoCode, Market_Segment, IsConfidential, Owner_EmployeeNumber, Gross_Fee_AUD, Description, SystemModstamp,
       IsDeleted, landed_at
FROM landing_opportunity
WHERE landed_at >= TIMESTAMPTZ '2024-05-01 00:00:00+00'
