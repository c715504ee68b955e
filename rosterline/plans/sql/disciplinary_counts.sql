WITH {population_ctes},
{report_ctes}
SELECT ofndr_num, writeups, writeups_month FROM writeups
