WITH {repaired_ctes}
SELECT * FROM periods
