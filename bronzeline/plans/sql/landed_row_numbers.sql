-- Landed rows numbered in (landing_file, landing_row) order.
SELECT landing_file, landing_row, row_number() OVER (ORDER BY landing_file, landing_row) AS row_number
FROM landing_opportunity
