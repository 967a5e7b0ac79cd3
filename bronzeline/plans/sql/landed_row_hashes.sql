-- SHA-256 of the 16 source values joined by '||', NULLs skipped.
SELECT landing_file, landing_row,
       sha256(concat_ws('||', Id, AccountId, Name, StageName, Amount, Expected_Revenue, Probability_Pct, CloseDate,
                        CurrencyIsoCode, Market_Segment, IsConfidential, Owner_EmployeeNumber, Gross_Fee_AUD,
                        Description, SystemModstamp, IsDeleted)) AS row_hash
FROM landing_opportunity
