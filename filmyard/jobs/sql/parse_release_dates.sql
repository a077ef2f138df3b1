-- uses: standard_entries
WITH found AS (
    SELECT rec_no, regexp_extract(
        text,
        replace(replace(
            -- The four ways to write a date, and the month names that they may use.
            '(MONTH\s[123]\d,\s\d{4})|(\d{4}.[01]\d.[123]\d)|(MONTH\s\d{4})|(\d{4})',
            '\s', '[\s\v\x85\p{Z}]'), 'MONTH',
        '(?:January|February|March|April|May|June|July|August|September|October|November|December)'
        ),
        ['one', 'two', 'three', 'four']
    ) AS forms
    FROM standard_entries
    WHERE field = 'Release date'
), dated AS (
    SELECT
        rec_no,
        nullif(concat(forms.one, forms.two, forms.three, forms.four), '') AS matched,
        CASE matched
            WHEN forms.one THEN 1 WHEN forms.two THEN 2
            WHEN forms.three THEN 3 WHEN forms.four THEN 4
        END AS form,
        regexp_replace(matched, '[^A-Za-z0-9]+', ' ', 'g') AS words,
        CASE form
            WHEN 1 THEN try_strptime(words, '%B %d %Y')
            WHEN 2
                THEN try_strptime(matched[1:4] || matched[6:7] || matched[9:10], '%Y%m%d')
            WHEN 3 THEN try_strptime(words, '%B %Y')
            WHEN 4 THEN try_strptime(words, '%Y')
        END::DATE AS day
    FROM found
)
SELECT rec_no, matched, form, CASE WHEN year(day) > 0 THEN day END AS release_date
FROM wiki_records LEFT JOIN dated USING (rec_no)
