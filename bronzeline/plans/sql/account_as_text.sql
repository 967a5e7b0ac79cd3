-- account_current with every value as text in the Bronze forms.
SELECT CAST(account_id AS VARCHAR) AS account_id, account_number, name, billing_country,
       CAST(parent_id AS VARCHAR) AS parent_id, CAST(registration_date AS VARCHAR) AS registration_date,
       CAST(is_deleted AS VARCHAR) AS is_deleted, CAST(credit_limit AS VARCHAR) AS credit_limit,
       strftime(modified_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(modified_at) % 1000000 <> 0 THEN '.' || rtrim(lpad(CAST(epoch_us(modified_at) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END AS modified_at
FROM account_current
