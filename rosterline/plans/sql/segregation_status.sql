WITH {population_ctes},
{report_ctes}
SELECT ofndr_num, ad_seg FROM segregation
