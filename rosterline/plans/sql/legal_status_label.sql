SELECT lgl_stat_cd,
       CASE WHEN lgl_stat_cd = 'C' THEN 'Sentenced' WHEN lgl_stat_cd = '1' THEN 'Non-Criminal'
            WHEN lgl_stat_cd = 'X' THEN 'Federal Inmate' ELSE 'Unsentenced' END AS label,
       count(*) AS row_count
FROM ofndr_lgl_stat GROUP BY lgl_stat_cd
