WITH {population_ctes},
{report_ctes},
status AS (SELECT DISTINCT ofndr_num FROM ofndr_lgl_stat WHERE stat_beg_dt <= {report_date} AND (stat_end_dt > {report_date} OR (stat_end_dt IS NULL AND {today} > {report_date}))),
n AS (SELECT count(*) AS n FROM cohort),
covered AS (
    SELECT 'legal_status' AS attribute, count(*) AS covered FROM cohort WHERE ofndr_num IN (SELECT ofndr_num FROM status)
    UNION ALL SELECT 'release', count(DISTINCT ofndr_num) FROM release
    UNION ALL SELECT 'segregation', count(DISTINCT ofndr_num) FROM segregation
    UNION ALL SELECT 'bed', count(DISTINCT ofndr_num) FROM beds
    UNION ALL SELECT 'parole', count(DISTINCT ofndr_num) FROM parole
    UNION ALL SELECT 'furlough', count(DISTINCT ofndr_num) FROM furlough
    UNION ALL SELECT 'custody', count(DISTINCT ofndr_num) FROM custody
    UNION ALL SELECT 'writeups', count(DISTINCT ofndr_num) FROM writeups
    UNION ALL SELECT 'job', count(DISTINCT ofndr_num) FROM active_jobs)
SELECT attribute, covered, n - covered AS missing FROM covered, n
