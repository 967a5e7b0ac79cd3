-- Rows landed strictly after 2024-10-01 00:00 UTC.
SELECT landing_file, landing_row, Id, landed_at FROM landing_opportunity
WHERE landed_at > TIMESTAMPTZ '2024-10-01 00:00:00+00'
