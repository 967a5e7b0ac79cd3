-- Rows per landed file and the dated Staging and Archive folders of a load at 2024-12-31 13:05 UTC.
SELECT landing_file, count(*) AS rows,
       'Staging/CRM/opportunity/' || strftime(TIMESTAMPTZ '2024-12-31 13:05:00+00' AT TIME ZONE 'Australia/Sydney',
                                              '%Y/%m/%d/%H/%M') AS staging_path,
       'Archive/CRM/opportunity/' || strftime(TIMESTAMPTZ '2024-12-31 13:05:00+00' AT TIME ZONE 'Australia/Sydney',
                                              '%Y/%m/%d/%H/%M') AS archive_path
FROM landing_opportunity GROUP BY landing_file
