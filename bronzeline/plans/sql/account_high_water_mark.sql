-- Highest change version, compared as a number.
SELECT coalesce(max(TRY_CAST(trim(CAST(SYS_CHANGE_VERSION AS VARCHAR)) AS BIGINT)), 0) AS high_water_mark
FROM account_change
