WITH {population_ctes}
SELECT ofndr_num, age,
       CASE WHEN age IS NULL THEN 'error' WHEN age < 20 THEN '16-19' WHEN age >= 80 THEN '80+'
            ELSE CAST(age // 5 * 5 AS VARCHAR) || '-' || CAST(age // 5 * 5 + 4 AS VARCHAR) END AS age_group
FROM (SELECT ofndr_num, CAST(date_sub('year', dob, {report_date}) AS INTEGER) AS age FROM best_dob)
