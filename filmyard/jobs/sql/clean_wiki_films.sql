-- uses: typed_film_pages, dedupe_wiki_films
FROM typed_film_pages SEMI JOIN dedupe_wiki_films USING (rec_no)
