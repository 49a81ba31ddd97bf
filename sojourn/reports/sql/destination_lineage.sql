WITH RECURSIVE entries AS (
    SELECT * FROM ${code_entries}
    WHERE kind = 'destination' AND code IN (SELECT code FROM ${destination_dim})
),
links AS (SELECT entries.code, other.code AS other FROM entries JOIN entries AS other USING (label)),
reach AS (
    SELECT code, other FROM links
    UNION
    SELECT reach.code, links.other FROM reach JOIN links ON links.code = reach.other
),
members AS (SELECT code, min(other) AS lineage FROM reach GROUP BY ALL),
lineages AS (
    SELECT lineage, count(DISTINCT code) AS codes, count(DISTINCT label) AS labels,
           arg_max(label, position) AS latest_label
    FROM entries JOIN members USING (code)
    GROUP BY ALL
)
SELECT * FROM members JOIN lineages USING (lineage)
