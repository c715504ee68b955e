WITH {population_ctes},
{report_ctes}
SELECT ofndr_num, employed FROM employment
