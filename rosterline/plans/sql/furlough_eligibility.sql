WITH {population_ctes},
{report_ctes}
SELECT ofndr_num, furlough_date FROM furlough
