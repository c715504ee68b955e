-- Counted day by day.
WITH {facility_ctes},
people AS (
    SELECT DISTINCT ofndr_num,
           CASE WHEN race_cd IN ('C', 'D', 'E', 'F', 'G', 'I', 'J', 'K', 'L', 'N', 'O', 'Q') THEN 'Alaska Native'
                WHEN race_cd IN ('A', 'P', 'R') THEN 'Asian Pacific Islander'
                WHEN race_cd = 'B' THEN 'Black' WHEN race_cd = 'H' THEN 'Hispanic' WHEN race_cd = 'W' THEN 'White'
                ELSE 'Unknown' END AS race_type,
           CASE WHEN sex = 'F' THEN 'Female' WHEN sex = 'M' THEN 'Male' ELSE 'Transgender' END AS sex
    FROM ofndr WHERE ofndr_num IN (SELECT ofndr_num FROM ofndr_dob)
),
days AS (SELECT CAST(d AS DATE) AS d FROM range(date_trunc('month', {first_month_end}), {report_date} + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
daily AS (
    SELECT DISTINCT d.d, f.facility, p.race_type, p.sex, p.ofndr_num
    FROM days d JOIN ofndr_loc_hist h ON h.assgn_dt <= d.d AND coalesce(h.end_dt, {today}) > d.d
    JOIN facilities f ON f.body_loc_cd = h.body_loc_cd
    JOIN people p ON p.ofndr_num = h.ofndr_num
)
SELECT facility, race_type, sex, count(DISTINCT (y.d, y.ofndr_num)) AS person_days, count(DISTINCT c.dcpln_case_id) AS cases,
       count(DISTINCT c.dcpln_case_id) * 1000 / count(DISTINCT (y.d, y.ofndr_num)) AS rate
FROM daily y LEFT JOIN dcpln_case c ON c.ofndr_num = y.ofndr_num AND c.filing_dt = y.d
GROUP BY facility, race_type, sex
