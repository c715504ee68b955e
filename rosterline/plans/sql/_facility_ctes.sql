-- Shared CTE: correctional location codes with their readable facility label.
facilities AS (
    SELECT body_loc_cd,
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
           END AS facility
    FROM (SELECT *, regexp_replace(body_loc_desc, '^\s+|\s+$', '', 'g') AS fac FROM body_loc_cd WHERE loc_typ_cd = 'C')
)
