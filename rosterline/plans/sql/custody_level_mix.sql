WITH {population_ctes},
{report_ctes}
SELECT p.facility, c.custody_level, count(DISTINCT p.ofndr_num) AS people
FROM (SELECT DISTINCT body_loc_desc AS facility, ofndr_num FROM population) p
LEFT JOIN custody c ON c.ofndr_num = p.ofndr_num
GROUP BY p.facility, c.custody_level
