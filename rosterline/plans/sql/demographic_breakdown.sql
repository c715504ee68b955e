WITH {population_ctes}
SELECT body_loc_desc AS facility, sex, race_type, age_group, lgl_stat_cd, count(DISTINCT ofndr_num) AS people
FROM population GROUP BY body_loc_desc, sex, race_type, age_group, lgl_stat_cd
