-- The three cells of each listed row that decide about its delivery, and whether each is bad.
-- uses: clean_catalogue
SELECT raw.delivery, row_no, unnest([
    {place: 1, column_name: 'budget', tried: 'bigint', cell: raw.budget, bad: typed.budget IS NULL},
    {place: 2, column_name: 'popularity', tried: 'double', cell: raw.popularity,
        bad: typed.popularity IS NULL AND raw.popularity IS NOT NULL},
    {place: 3, column_name: 'release_date', tried: 'date', cell: raw.release_date,
        bad: typed.release_date IS NULL AND raw.release_date IS NOT NULL}
], recursive := true)
FROM film_catalogue raw JOIN clean_catalogue typed USING (row_no)
