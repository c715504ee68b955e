WITH {population_ctes}
SELECT ofndr_num, dob FROM best_dob
