WITH {population_ctes},
{report_ctes}
SELECT body_loc_desc AS facility, ad_seg, count(DISTINCT ofndr_num) AS people
FROM report WHERE ad_seg <> '' GROUP BY body_loc_desc, ad_seg
