WITH v AS (
    SELECT ofndr_num, max(parole_elig_tracking_id) AS version FROM parole_elig_dt
    WHERE parole_elig_date_type_cd = 'D' AND (parole_elig_date_stat_cd IS NULL OR parole_elig_date_stat_cd = 'O')
    GROUP BY ofndr_num)
SELECT p.* FROM parole_elig_dt p WHERE p.parole_elig_tracking_id IN (SELECT version FROM v)
