-- param: stays = (SELECT * FROM ofndr_loc_hist WHERE updt_ts <= {known_at})
WITH {population_ctes}
SELECT ofndr_num, body_loc_desc, race_type, sex, lgl_stat_cd, dob, assgn_dt, age, age_group, date FROM population
