SELECT ofndr_num,
       CASE WHEN race_cd IN ('C', 'D', 'E', 'F', 'G', 'I', 'J', 'K', 'L', 'N', 'O', 'Q') THEN 'Alaska Native'
            WHEN race_cd IN ('A', 'P', 'R') THEN 'Asian Pacific Islander'
            WHEN race_cd = 'B' THEN 'Black' WHEN race_cd = 'H' THEN 'Hispanic' WHEN race_cd = 'W' THEN 'White'
            ELSE 'Unknown' END AS race_type
FROM ofndr
