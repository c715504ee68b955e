WITH b AS (SELECT body_loc_cd, regexp_replace(body_loc_desc, '^\s+|\s+$', '', 'g') AS fac FROM body_loc_cd WHERE loc_typ_cd = 'C'),
lab AS (SELECT body_loc_cd,
       CASE WHEN fac IN ('NORTHGATE INTAKE JAIL', 'HARBOR VIEW PRETRIAL') THEN 'Northgate Jail'
            WHEN fac IN ('RAVEN RIDGE CC', 'RAVEN RIDGE TRANSITIONAL') THEN 'Raven Ridge CC'
            WHEN fac = 'RAVEN RIDGE PRETRIAL' THEN 'Raven Ridge Pretrial'
            WHEN starts_with(fac, 'COPPER FLATS') THEN 'Copper Flats CC'
            WHEN fac = 'BLUE HERON MTN CC' THEN 'Blue Heron Mtn'
            WHEN fac = 'PT. DUNMORE CF' THEN 'Pt. Dunmore'
            WHEN fac = 'SEAL COVE CC' THEN 'Seal Cove CC'
            WHEN fac = 'TANNER-OKWIK CC' THEN 'Tanner-Okwik CC'
            ELSE array_to_string(list_transform(string_split(lower(fac), ''), lambda c, i:
                     CASE WHEN i = 1 OR NOT regexp_matches(string_split(lower(fac), '')[i - 1], '[\pL\pN]')
                          THEN upper(c) ELSE c END), '') END AS facility FROM b),
stays AS (
    SELECT h.ofndr_num, l.facility, h.assgn_dt, h.end_dt, coalesce(h.end_dt, {today}) AS e
    FROM ofndr_loc_hist h JOIN lab l ON l.body_loc_cd = h.body_loc_cd
    WHERE coalesce(h.end_dt, {today}) > h.assgn_dt),
spread AS (
    SELECT s.*, m::DATE AS month_start
    FROM stays s, range(date_trunc('month', s.assgn_dt), s.e, INTERVAL 1 MONTH) t(m)),
people AS (SELECT month_start, facility, count(DISTINCT ofndr_num) AS people FROM spread GROUP BY 1, 2),
cases AS (
    SELECT date_trunc('month', c.filing_dt)::DATE AS month_start, s.facility, count(DISTINCT c.dcpln_case_id) AS cases
    FROM dcpln_case c JOIN stays s ON s.ofndr_num = c.ofndr_num AND s.assgn_dt <= c.filing_dt
     AND (s.end_dt > c.filing_dt OR (s.end_dt IS NULL AND {today} > c.filing_dt))
    GROUP BY 1, 2)
SELECT p.month_start, p.facility, p.people, coalesce(c.cases, 0) AS cases,
       coalesce(c.cases, 0) * 100.0 / p.people AS cases_per_100
FROM people p LEFT JOIN cases c ON c.month_start = p.month_start AND c.facility IS NOT DISTINCT FROM p.facility
