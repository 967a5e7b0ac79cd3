-- The pipeline at each month's end in Sydney: every opportunity's latest version before it.
WITH timed AS (
  SELECT *, coalesce(
         CASE WHEN ends_with(SystemModstamp, 'Z')
              THEN try_strptime(left(SystemModstamp, length(SystemModstamp) - 1) || '+0000', '%Y-%m-%dT%H:%M:%S%z') END,
         try_strptime(SystemModstamp || '+0000', '%Y-%m-%d %H:%M:%S%z'),
         try_strptime(SystemModstamp, '%Y-%m-%dT%H:%M:%S.%g%z')) AS changed FROM landing_opportunity
), versions AS (
  SELECT * FROM timed WHERE changed IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Id, changed ORDER BY landed_at DESC, landing_file DESC, landing_row DESC) = 1
), months AS (
  SELECT DISTINCT date_trunc('month', timezone('Australia/Sydney', changed)) AS month FROM versions
), standing AS (
  SELECT m.month, v.* FROM months m JOIN versions v ON v.changed < timezone('Australia/Sydney', m.month + INTERVAL 1 MONTH)
  QUALIFY row_number() OVER (PARTITION BY m.month, v.Id ORDER BY v.changed DESC) = 1
)
SELECT CAST(month AS DATE) AS month, lower(trim(StageName, ' ')) AS stage, upper(trim(CurrencyIsoCode, ' ')) AS currency, count(*) AS opportunities,
       CAST(coalesce(sum(TRY_CAST(round(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(Amount, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN regexp_replace(Amount, '^\s+|\s+$', '', 'g') END AS DECIMAL(38,18)), 2) AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS amount,
       CAST(coalesce(sum(TRY_CAST(round(TRY_CAST(CASE WHEN regexp_full_match(regexp_replace(Expected_Revenue, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN regexp_replace(Expected_Revenue, '^\s+|\s+$', '', 'g') END AS DECIMAL(38,18)), 2) AS DECIMAL(18,2))), 0) AS DECIMAL(28,2)) AS expected_revenue
FROM standing
WHERE NOT coalesce(lower(trim(IsDeleted)) IN ('true','t','yes','y','1'), false)
GROUP BY ALL
