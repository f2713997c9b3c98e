-- uses: keyed_creditors
WITH spellings AS (SELECT DISTINCT name_key FROM keyed_creditors WHERE length(name_key) >= 10)
SELECT a.name_key AS name_a, b.name_key AS name_b, levenshtein(a.name_key, b.name_key)::INT AS edit_distance
FROM spellings a JOIN spellings b ON a.name_key < b.name_key AND abs(length(a.name_key) - length(b.name_key)) <= 2
WHERE edit_distance <= 2
