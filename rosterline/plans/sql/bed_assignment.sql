WITH {population_ctes},
{report_ctes}
SELECT ofndr_num, bed_assign FROM beds
