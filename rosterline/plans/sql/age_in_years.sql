WITH {population_ctes}
SELECT ofndr_num, dob, CAST(date_sub('year', dob, {report_date}) AS INTEGER) AS age FROM best_dob
