WITH r1 AS (
    SELECT DISTINCT ofndr_num FROM (WITH {population_ctes} SELECT ofndr_num FROM population)),
r2 AS (SELECT DISTINCT ofndr_num FROM (WITH {population_ctes_previous} SELECT ofndr_num FROM population))
SELECT ofndr_num, 'entered' AS change_type FROM r1 WHERE ofndr_num NOT IN (SELECT ofndr_num FROM r2)
UNION ALL
SELECT ofndr_num, 'left' FROM r2 WHERE ofndr_num NOT IN (SELECT ofndr_num FROM r1)
