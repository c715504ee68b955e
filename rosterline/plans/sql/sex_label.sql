SELECT ofndr_num, CASE WHEN sex = 'F' THEN 'Female' WHEN sex = 'M' THEN 'Male' ELSE 'Transgender' END AS sex
FROM ofndr
