WITH RECURSIVE names AS (
  SELECT DISTINCT ofndr_num, dob, regexp_replace(upper(strip_accents(last_name)), '[^\p{L}]', '', 'g') AS l,
         regexp_replace(upper(strip_accents(first_name)), '[^\p{L}]', '', 'g') AS f
  FROM ofndr_name JOIN ofndr_dob USING (ofndr_num)
  WHERE dob <> DATE '1900-01-01'),
matches AS (
  SELECT DISTINCT a.ofndr_num AS a, b.ofndr_num AS b
  FROM names a JOIN names b ON a.dob = b.dob AND a.ofndr_num <> b.ofndr_num
  WHERE a.l <> '' AND a.f <> '' AND b.l <> '' AND b.f <> '' AND levenshtein(a.l, b.l) + levenshtein(a.f, b.f) <= 1),
reached AS (
  SELECT a, b FROM matches
  UNION
  SELECT r.a, m.b FROM reached r JOIN matches m ON r.b = m.a),
kept AS (SELECT a AS ofndr_num, least(a, min(b)) AS kept_num FROM reached GROUP BY a)
SELECT ofndr_num, kept_num, count(*) OVER (PARTITION BY kept_num) AS group_size FROM kept
