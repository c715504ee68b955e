SELECT 'ofndr.race_cd' AS column_name, CAST(race_cd AS VARCHAR) AS value, count(*) AS row_count FROM ofndr GROUP BY race_cd
UNION ALL
SELECT 'ofndr.sex' AS column_name, CAST(sex AS VARCHAR) AS value, count(*) AS row_count FROM ofndr GROUP BY sex
UNION ALL
SELECT 'ofndr_dob.dob_typ_cd' AS column_name, CAST(dob_typ_cd AS VARCHAR) AS value, count(*) AS row_count FROM ofndr_dob GROUP BY dob_typ_cd
UNION ALL
SELECT 'ofndr_lgl_stat.lgl_stat_cd' AS column_name, CAST(lgl_stat_cd AS VARCHAR) AS value, count(*) AS row_count FROM ofndr_lgl_stat GROUP BY lgl_stat_cd
UNION ALL
SELECT 'parole_elig_dt.parole_elig_date_type_cd' AS column_name, CAST(parole_elig_date_type_cd AS VARCHAR) AS value, count(*) AS row_count FROM parole_elig_dt GROUP BY parole_elig_date_type_cd
UNION ALL
SELECT 'parole_elig_dt.parole_elig_date_stat_cd' AS column_name, CAST(parole_elig_date_stat_cd AS VARCHAR) AS value, count(*) AS row_count FROM parole_elig_dt GROUP BY parole_elig_date_stat_cd
UNION ALL
SELECT 'wrk_prog_assign.scrn_dcsn_cd' AS column_name, CAST(scrn_dcsn_cd AS VARCHAR) AS value, count(*) AS row_count FROM wrk_prog_assign GROUP BY scrn_dcsn_cd
UNION ALL
SELECT 'wrk_prog_assign.exit_typ_cd' AS column_name, CAST(exit_typ_cd AS VARCHAR) AS value, count(*) AS row_count FROM wrk_prog_assign GROUP BY exit_typ_cd
UNION ALL
SELECT 'body_loc_cd.loc_typ_cd' AS column_name, CAST(loc_typ_cd AS VARCHAR) AS value, count(*) AS row_count FROM body_loc_cd GROUP BY loc_typ_cd
