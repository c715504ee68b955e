WITH {population_ctes},
{report_ctes}
SELECT ofndr_num, custody_level FROM custody
