-- account_current with its integer columns as 32-bit floats.
SELECT CAST(account_id AS FLOAT) AS account_id, account_number, name, billing_country,
       CAST(parent_id AS FLOAT) AS parent_id, registration_date, is_deleted, credit_limit, modified_at
FROM account_current
