WITH {population_ctes},
{report_ctes}
SELECT ofndr_num, parole_date FROM parole
