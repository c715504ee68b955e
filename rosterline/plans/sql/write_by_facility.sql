WITH {population_ctes},
{report_ctes}
SELECT body_loc_desc AS facility, strftime({report_date}, '%B-%Y') AS folder, count(*) AS rows_written
FROM report GROUP BY body_loc_desc
