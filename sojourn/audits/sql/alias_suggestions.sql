-- Texts are one edit apart if cutting one letter from either or both, at one place, makes them equal.
WITH unanswered AS (
    SELECT DISTINCT label AS destination,
           regexp_replace(lower(trim(label, ' ')), ' \(city\)\z', '') AS text
    FROM ${destination_dim} LEFT JOIN place_aliases ON place_aliases.destination = label
    WHERE coalesce(query, label) NOT IN (SELECT query FROM gazetteer)
),
words AS (
    SELECT query, regexp_replace(lower(trim(query, ' ')), ' \(city\)\z', '') AS word FROM gazetteer
),
near AS (
    SELECT destination, query, (text <> word)::BIGINT AS edits
    FROM unanswered JOIN words ON abs(length(text) - length(word)) <= 1
    WHERE list_bool_or(list_transform(range(length(text) + 1), lambda kept: list_has_any(
        [text, left(text, kept) || substr(text, kept + 2)],
        [word, left(word, kept) || substr(word, kept + 2)])))
)
SELECT destination, first(query ORDER BY edits, query) AS suggestion, min(edits) AS edits,
       count(query) AS candidates
FROM unanswered LEFT JOIN near USING (destination)
GROUP BY destination
