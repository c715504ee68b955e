WITH {population_ctes},
{report_ctes}
SELECT ofndr_num, count(*) AS row_count FROM report GROUP BY ofndr_num HAVING count(*) > 1
