WITH {population_ctes},
{report_ctes}
SELECT ofndr_num, release FROM release
