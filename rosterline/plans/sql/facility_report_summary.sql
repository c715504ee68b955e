WITH {population_ctes},
{report_ctes},
persons AS (SELECT DISTINCT body_loc_desc AS facility, ofndr_num, writeups, writeups_month, employed FROM report),
seg AS (SELECT DISTINCT body_loc_desc AS facility, ofndr_num, ad_seg FROM report),
a AS (SELECT facility, count(DISTINCT ofndr_num) AS people, sum(writeups) AS writeups,
             sum(writeups_month) AS writeups_month,
             count(DISTINCT CASE WHEN employed = 'Yes' THEN ofndr_num END) AS employed
      FROM persons GROUP BY facility),
b AS (SELECT facility, count(DISTINCT ofndr_num) AS segregated FROM seg WHERE ad_seg <> '' GROUP BY facility)
SELECT a.facility, a.people, a.writeups, a.writeups_month, a.employed,
       CAST(a.employed AS DOUBLE) / a.people AS employment_share, coalesce(b.segregated, 0) AS segregated
FROM a LEFT JOIN b ON a.facility IS NOT DISTINCT FROM b.facility
