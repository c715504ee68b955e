WITH {population_ctes}
SELECT body_loc_desc AS facility, count(DISTINCT ofndr_num) AS people, count(*) AS row_count
FROM population GROUP BY body_loc_desc
