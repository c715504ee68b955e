-- Shared CTEs: the roster's enrichments and the roster report (needs the population CTEs before it).
release AS (
    SELECT ofndr_num, max(rlse_dt) AS release FROM prsn_rlse
    WHERE rlse_tm IS NULL AND ofndr_num IN (SELECT ofndr_num FROM cohort)
    GROUP BY ofndr_num
),
seg_rows AS (
    SELECT ofndr_num, typ_begin_dt, trim(ad_seg_typ_desc) AS ad_seg FROM ad_seg_typ
    WHERE ad_seg_typ_desc IS NOT NULL AND begin_dt <= {report_date}
      AND (end_dt > {report_date} OR (end_dt IS NULL AND {today} > {report_date}))
      AND ofndr_num IN (SELECT ofndr_num FROM cohort)
),
segregation AS (
    SELECT DISTINCT s.ofndr_num, s.ad_seg FROM seg_rows s
    JOIN (SELECT ofndr_num, max(typ_begin_dt) AS latest FROM seg_rows GROUP BY ofndr_num) x
      ON x.ofndr_num = s.ofndr_num AND s.typ_begin_dt = x.latest
),
beds AS (
    SELECT ofndr_num, coalesce(trim(p_house_sctn_name), 'NA') || ' ' || coalesce(trim(cell_id), 'NA') || ' '
                      || coalesce(trim(bed_name), 'NA') AS bed_assign
    FROM dio_ofndr_bed
    WHERE strt_dt <= {report_date} AND (end_dt > {report_date} OR (end_dt IS NULL AND {today} > {report_date}))
      AND ofndr_num IN (SELECT ofndr_num FROM cohort)
),
parole_version AS (
    SELECT ofndr_num, max(parole_elig_tracking_id) AS version FROM parole_elig_dt
    WHERE parole_elig_date_type_cd = 'D' AND (parole_elig_date_stat_cd IS NULL OR parole_elig_date_stat_cd = 'O')
      AND ofndr_num IN (SELECT ofndr_num FROM cohort)
    GROUP BY ofndr_num
),
parole AS (
    SELECT v.ofndr_num, max(p.parole_elig_date) AS parole_date
    FROM parole_version v JOIN parole_elig_dt p ON p.parole_elig_tracking_id = v.version
    GROUP BY v.ofndr_num
),
furlough AS (
    SELECT ofndr_num, max(furlgh_elgb_dt) AS furlough_date FROM ofndr_clfn
    WHERE furlgh_elgb_dt > {report_date} AND ofndr_num IN (SELECT ofndr_num FROM cohort)
    GROUP BY ofndr_num
),
custody AS (
    SELECT DISTINCT ofndr_num, trim(clfn_cstdy_title) AS custody_level FROM ofndr_clfn
    WHERE clfn_cstdy_title IS NOT NULL AND effective_date <= {report_date}
      AND (end_dt > {report_date} OR (end_dt IS NULL AND {today} > {report_date}))
      AND ofndr_num IN (SELECT ofndr_num FROM cohort)
),
since AS (SELECT ofndr_num, min(assgn_dt) AS since FROM population GROUP BY ofndr_num),
writeups AS (
    SELECT s.ofndr_num, count(*) AS writeups, count(*) FILTER (WHERE c.filing_dt >= {month_start}) AS writeups_month
    FROM since s JOIN dcpln_case c
      ON c.ofndr_num = s.ofndr_num AND c.filing_dt >= s.since AND c.filing_dt <= {report_date}
    GROUP BY s.ofndr_num
),
active_jobs AS (
    SELECT * FROM wrk_prog_assign
    WHERE job_title_cd IS NOT NULL AND wrk_prog_strt_dt <= {report_date}
      AND (end_dt > {report_date} OR (end_dt IS NULL AND {today} > {report_date}))
      AND ofndr_num IN (SELECT ofndr_num FROM cohort)
),
employment AS (
    SELECT ofndr_num, CASE WHEN ofndr_num IN (SELECT ofndr_num FROM active_jobs) THEN 'Yes' ELSE 'No' END AS employed
    FROM cohort
),
enriched AS (
    SELECT p.ofndr_num, p.age, p.lgl_stat_cd, p.race_type, p.sex, p.dob, p.assgn_dt, p.body_loc_desc,
           r.release, g.ad_seg, b.bed_assign, pa.parole_date, f.furlough_date, cu.custody_level
    FROM population p
    LEFT JOIN release r ON r.ofndr_num = p.ofndr_num
    LEFT JOIN segregation g ON g.ofndr_num = p.ofndr_num
    LEFT JOIN beds b ON b.ofndr_num = p.ofndr_num
    LEFT JOIN parole pa ON pa.ofndr_num = p.ofndr_num
    LEFT JOIN furlough f ON f.ofndr_num = p.ofndr_num
    LEFT JOIN custody cu ON cu.ofndr_num = p.ofndr_num
),
report AS (
    SELECT x.ofndr_num, x.age, x.lgl_stat_cd, x.race_type, x.sex, x.dob, x.assgn_dt, x.body_loc_desc, x.release,
           coalesce(x.ad_seg, '') AS ad_seg, x.bed_assign, x.parole_date, x.furlough_date, x.custody_level,
           coalesce(w.writeups, 0) AS writeups, coalesce(w.writeups_month, 0) AS writeups_month,
           coalesce(e.employed, 'No') AS employed
    FROM enriched x
    LEFT JOIN writeups w ON w.ofndr_num = x.ofndr_num
    LEFT JOIN employment e ON e.ofndr_num = x.ofndr_num
)
