WITH {population_ctes},
{report_ctes}
SELECT facility, strftime({report_date}, '%B-%Y') AS folder,
       facility || '_' || strftime({report_date}, '%B') || CAST(day({report_date}) AS VARCHAR) AS file_stem,
       strftime({report_date}, '%B %Y') AS title
FROM (SELECT DISTINCT body_loc_desc AS facility FROM report)
