WITH {population_ctes}
SELECT * FROM dcpln_case WHERE ofndr_num IN (SELECT ofndr_num FROM cohort)
