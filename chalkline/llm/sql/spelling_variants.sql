WITH RECURSIVE occurrences AS (
    SELECT unnest(regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[A-Za-z\x{C0}-\x{FF}]+'
           )) AS word
    FROM documents
), words AS (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING count(*) >= 3
), deletions AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(generate_series(1, length(word))) AS place FROM words)
), near AS (
    SELECT a.word, b.word AS other FROM deletions a JOIN deletions b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT d.word, w.word FROM deletions d JOIN words w ON w.word = d.rest
    UNION SELECT w.word, d.word FROM deletions d JOIN words w ON w.word = d.rest
), best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
    FROM near JOIN words ON words.word = near.other
    GROUP BY near.word
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN other_n >= 2 * n THEN other END AS form,
           CASE WHEN other_n >= 2 * n THEN other_n END AS form_n
    FROM words LEFT JOIN best USING (word)
), roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL SELECT forms.word, roots.root FROM forms JOIN roots ON roots.word = forms.form
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
