-- Shared CTEs: best birth date and the recoded roster (population) for {report_date}.
best_dob AS (
    SELECT ofndr_num, dob FROM (
        SELECT ofndr_num, dob,
               row_number() OVER (PARTITION BY ofndr_num
                                  ORDER BY CASE WHEN dob_typ_cd = 'D' THEN 0 ELSE 1 END, name_id, dob NULLS LAST) AS rn
        FROM ofndr_dob) WHERE rn = 1
),
pop_raw AS (
    SELECT DISTINCT h.ofndr_num, b.body_loc_desc, o.race_cd, o.sex, s.lgl_stat_cd, d.dob, h.assgn_dt
    FROM {stays} h
    JOIN body_loc_cd b ON b.body_loc_cd = h.body_loc_cd
    JOIN ofndr o ON o.ofndr_num = h.ofndr_num
    JOIN best_dob d ON d.ofndr_num = h.ofndr_num
    LEFT JOIN (SELECT ofndr_num, lgl_stat_cd FROM ofndr_lgl_stat
               WHERE stat_beg_dt <= {report_date}
                 AND (stat_end_dt > {report_date} OR (stat_end_dt IS NULL AND {today} > {report_date}))) s
           ON s.ofndr_num = h.ofndr_num
    WHERE b.loc_typ_cd = 'C' AND h.assgn_dt <= {report_date}
      AND (h.end_dt > {report_date} OR (h.end_dt IS NULL AND {today} > {report_date}))
),
pop_trim AS (
    SELECT *, regexp_replace(body_loc_desc, '^\s+|\s+$', '', 'g') AS fac,
           CAST(date_sub('year', dob, {report_date}) AS INTEGER) AS age
    FROM pop_raw
),
population AS (
    SELECT ofndr_num,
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
                              THEN upper(c) ELSE c END), '')
           END AS body_loc_desc,
           CASE WHEN race_cd IN ('C', 'D', 'E', 'F', 'G', 'I', 'J', 'K', 'L', 'N', 'O', 'Q') THEN 'Alaska Native'
                WHEN race_cd IN ('A', 'P', 'R') THEN 'Asian Pacific Islander'
                WHEN race_cd = 'B' THEN 'Black'
                WHEN race_cd = 'H' THEN 'Hispanic'
                WHEN race_cd = 'W' THEN 'White'
                ELSE 'Unknown' END AS race_type,
           CASE WHEN sex = 'F' THEN 'Female' WHEN sex = 'M' THEN 'Male' ELSE 'Transgender' END AS sex,
           CASE WHEN lgl_stat_cd = 'C' THEN 'Sentenced' WHEN lgl_stat_cd = '1' THEN 'Non-Criminal'
                WHEN lgl_stat_cd = 'X' THEN 'Federal Inmate' ELSE 'Unsentenced' END AS lgl_stat_cd,
           dob, assgn_dt, age,
           CASE WHEN age IS NULL THEN 'error' WHEN age < 20 THEN '16-19' WHEN age >= 80 THEN '80+'
                ELSE CAST(age // 5 * 5 AS VARCHAR) || '-' || CAST(age // 5 * 5 + 4 AS VARCHAR) END AS age_group,
           strftime({report_date}, '%B %Y') AS date
    FROM pop_trim
),
cohort AS (SELECT DISTINCT ofndr_num FROM population)
