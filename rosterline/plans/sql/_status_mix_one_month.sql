WITH {population_ctes}
SELECT body_loc_desc AS facility, lgl_stat_cd, count(DISTINCT ofndr_num) AS people
FROM population GROUP BY body_loc_desc, lgl_stat_cd
