-- Each key of a standard field, ranked from the strongest.
WITH rules(standard, keys) AS (VALUES
    ('Writer(s)', ['Written by', 'Story by', 'Screenplay by', 'Screen story by', 'Adaptation by']),
    ('Release date', ['Released', 'Release Date', 'Original release']),
    ('Composer(s)', ['Theme music composer', 'Music by']),
    ('Producer(s)', ['Producer', 'Produced by']),
    ('Production company(s)', ['Productioncompany ', 'Productioncompanies ']),
    ('Country', ['Country of origin']),
    ('Director', ['Directed by']),
    ('Distributor', ['Distributed by']),
    ('Editor(s)', ['Edited by']),
    ('Running time', ['Length'])
)
SELECT standard, unnest(keys || [standard]) AS field, unnest(range(len(keys) + 1)) AS rank
FROM rules
